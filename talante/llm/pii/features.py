"""Model features for a candidate span, derived from its format and surrounding text."""

from talante.llm.pii.candidates import SCORED_KINDS, digit_count, passes_luhn

# Context keywords that precede each kind of value, in English, Spanish, French and German.
CUES = {
    "telephone": "call phone tel mobile fax teléfono móvil llame téléphone appelez telefon",
    "account": "card iban account visa tarjeta cuenta carte compte konto kreditkarte",
    "identity": "ssn passport security dni nie pasaporte passeport ausweis reisepass",
    "birthdate": "born birth dob nacido nacida nacimiento naissance née geboren geburtsdatum",
    "device": "ip ipv6 mac host client",
    "secret": "token key secret password bearer clave contraseña clé passe passwort schlüssel",
    "harmless": (
        "order invoice isbn doi version build commit checksum sha md5 tracking serial model ticket "
        "total published updated pedido factura versión commande facture bestellung rechnung"
    ),
}
UNITS = "km kg bytes people euros eur usd dollars habitantes habitants einwohner"


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})({words.replace(' ', '|')})(?!\p{{L}})"


_FORMAT_FEATURES = [
    *[f"span.kind = '{kind}'" for kind in SCORED_KINDS],
    "length(span.value)",
    digit_count("span.value"),
    "regexp_count(span.value, '[a-z]')",
    "regexp_count(span.value, '[A-Z]')",
    "regexp_count(span.value, '[^A-Za-z0-9]+')",
    "regexp_count(span.value, '[.]')",
    "regexp_count(span.value, '[0-9][A-Za-z]')",
    "length(regexp_extract(span.value, '[A-Za-z0-9]+', 0))",
    passes_luhn("span.value"),
    "span.value RLIKE '^[+(0]'",
    "span.value RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'",
    "span.value RLIKE '^[0-9]{4}([ -]?[0-9]{4}){3}$'",
]
_CONTEXT_FEATURES = [
    *[
        f"lower(span.before) RLIKE r'{_any_word_pattern(words)}'"
        for words in CUES.values()
    ],
    "CASE span.kind "
    + " ".join(
        f"WHEN '{kind}' THEN lower(span.before) RLIKE r'{_any_word_pattern(words)}'"
        for kind, words in CUES.items()
    )
    + " ELSE false END",
    f"lower(span.after) RLIKE r'^ ?([%€$]|{_any_word_pattern(UNITS)})'",
    "right(span.before, 1) IN ('/', '#')",
]

# SQL for the feature vector of `span`, as an array of doubles.
FEATURES = f"array({', '.join(f'double({feature})' for feature in _FORMAT_FEATURES + _CONTEXT_FEATURES)})"
