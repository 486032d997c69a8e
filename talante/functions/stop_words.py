"""The default stop word list."""

from pyspark.ml.feature import StopWordsRemover

# Spanish negations. They are stop words by default, so "no bueno" scores like "bueno".
NEGATIONS = frozenset({"nada", "ni", "no", "sin"})

# Corrections to Spark's Spanish list, which has forms of "sentir" in place of those of "ser",
# misspells "vosotros" and lacks "si".
_EXCLUDED_STOP_WORDS = frozenset(
    "sentid sentida sentidas sentido sentidos siente sintiendo vosostras vosostros".split()
)
_EXTRA_STOP_WORDS = frozenset("ser si sido siendo vosotras vosotros".split())


def spanish_stop_words() -> frozenset[str]:
    """Return the 310 default Spanish stop words. Requires an active Spark session."""
    return (
        frozenset(StopWordsRemover.loadDefaultStopWords("spanish"))
        - _EXCLUDED_STOP_WORDS
        | _EXTRA_STOP_WORDS
    )
