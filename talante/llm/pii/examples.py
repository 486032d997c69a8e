"""Synthetic labeled examples for training when a corpus has no labels. All values are random.

They cover formats that are always PII, formats that are PII only after a context keyword, and hard
negatives such as dates, amounts, versions and checksums.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.llm.pii.features import CUES, UNITS

NUM_EXAMPLES = 9_000

# Character set for each placeholder in a format template. Other characters are literals.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}
_DATE_FORMATS = "0#/0#/19##|1#.0#.19##|19##-0#-1#|200#-1#-2#|#/#/##"
_DIGEST_FORMATS = f"{'&' * 32}|{'&' * 40}|{'!' * 40}|{'&' * 64}"
_CARD_FORMATS = "################|#### #### #### ####|####-####-####-####"

# Formats that are PII in any context, by kind.
_UNAMBIGUOUS_PII_FORMATS = {
    "telephone": "(###) ###-####|+# (###) ###-####|###-###-####|0# ## ## ## ##|0### #######",
    "account": f"{_CARD_FORMATS}|^^## #### #### #### #### ##|^^######################",
    "identity": "###-##-####|########^",
    "device": "&&:&&:&&:&&:&&:&&|!!:!!:!!:!!:!!:!!|2&&&:&&&:&&&&::&&&&:&&&|fe80::&&&&:&&&:&&&&",
    "mailbox": "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~.org|~~~## (arroba) ~~~~~ (punto) es",
    "secret": f"~~_{'*' * 32}|~~~_{'*' * 36}",
}
# Formats that are PII only when preceded by a context keyword.
_CONTEXTUAL_PII_FORMATS = {
    "telephone": "#########|##########|### ### ###|### ## ## ##|###-####|###.###.####",
    "account": "##########|############|####################|###############",
    "identity": "#########|^^#######|^########",
    "birthdate": _DATE_FORMATS,
    "secret": f"{_DIGEST_FORMATS}|{'*' * 24}|~~~~~~~~####",
}
# Formats that are never PII.
_NON_PII_FORMATS = (
    "1#:2#:3#|#:0#:1#|#.######|####.##|19##-20##|## ## ## ##|#.##.####|#.###.###|978-#-###-#####-#|"
    "1############|20##-0#-1# 1#|###.###.##.###|##.##.###.##|~~~~~~-~~~~~-20##|~~~~_~~~~~~_~#|"
    "^~~~~~~^~~~~~##|&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&|######|########|"
    f"{'#' * 40}|{'#' * 150}|{'## ' * 20}#|{'#### ' * 9}#"
)
_CASES_SCHEMA = "number bigint, kind string, shape string, cues string, units string"
_FILLER_WORDS = "the with see and was about de con para que une avec dans und mit von"


def generate_synthetic_examples(
    spark: SparkSession, size: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `size` short texts with ground-truth `spans`. Deterministic for a given seed."""
    cases = [(case_id, *case) for case_id, case in enumerate(_build_cases())]
    cases_df = create_small_df(spark, cases, _CASES_SCHEMA)
    rows = spark.range(seed * size, (seed + 1) * size)
    rows = rows.withColumn("number", F.col("id") % len(cases))
    prefix = F.concat(
        _choose_by_hash("lead", F.lit(_FILLER_WORDS)),
        F.lit(" "),
        _choose_by_hash("cue", F.col("cues")),
        _choose_by_hash("link", F.lit(' | | |: | is | = "| no. | = '), "[|]"),
    )
    suffix = F.concat(
        _choose_by_hash("stop", F.lit(" | | |. |, "), "[|]"),
        _choose_by_hash("unit", F.col("units")),
    )
    value = F.array_join(F.transform(F.split("shape", ""), _fill_placeholder), "")
    parts = rows.join(F.broadcast(cases_df), "number").select(
        "kind", prefix.alias("before"), value.alias("value"), suffix.alias("after")
    )
    span = (
        "struct(kind, length(before) AS start, length(before) + length(value) AS end)"
    )
    return parts.selectExpr(
        "concat(before, value, after) AS text",
        f"if(kind IS NULL, array(), array({span})) AS spans",
    )


def _build_cases() -> list[tuple]:
    """Return (kind, template, preceding words, following words) tuples. Non-PII has kind None."""
    groups = [
        (None, _NON_PII_FORMATS, _FILLER_WORDS, _FILLER_WORDS),
        (None, f"{_NON_PII_FORMATS}|{_CARD_FORMATS}", CUES["harmless"], _FILLER_WORDS),
        (None, "### ### ###|#########|# ### ###", _FILLER_WORDS, UNITS),
    ]
    for kind, templates in _UNAMBIGUOUS_PII_FORMATS.items():
        groups += [
            (kind, templates, cues, _FILLER_WORDS)
            for cues in (_FILLER_WORDS, CUES.get(kind, _FILLER_WORDS))
        ]
    for kind, templates in _CONTEXTUAL_PII_FORMATS.items():
        groups += [(kind, templates, CUES[kind], _FILLER_WORDS)]
        groups += [
            (None, templates, cues, _FILLER_WORDS)
            for cues in (_FILLER_WORDS, CUES["harmless"])
        ]
    return [
        (kind, template, *rest)
        for kind, templates, *rest in groups
        for template in templates.split("|")
    ]


def _choose_by_hash(salt: str, options: Column, separator: str = " ") -> Column:
    options = F.split(options, separator)
    return F.get(options, F.pmod(F.hash("id", F.lit(salt)), F.size(options)))


def _fill_placeholder(character: Column, place: Column) -> Column:
    alphabets = F.create_map(
        *[F.lit(part) for pair in _PLACEHOLDERS.items() for part in pair]
    )
    alphabet = F.coalesce(F.try_element_at(alphabets, character), character)
    return F.substring(alphabet, F.pmod(F.hash("id", place), F.length(alphabet)) + 1, 1)
