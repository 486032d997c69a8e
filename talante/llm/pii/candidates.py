"""Regex-based generators of candidate PII spans. They favor recall, and spans may overlap.

The patterns use possessive quantifiers and match only from the start of a character run, so very
long tokens cause neither a stack overflow in Java's regex engine nor quadratic matching time.
"""

from dataclasses import dataclass

from talante.llm.pii.arrays import let, prefix_scan

CONTEXT_CHARS = 32


def digit_count(value: str) -> str:
    """Return SQL that counts the ASCII digits in a string."""
    return f"regexp_count({value}, '[0-9]')"


def passes_luhn(value: str) -> str:
    """Return SQL that tests whether the digits in a string pass the Luhn checksum."""
    return f"luhn_check(regexp_replace({value}, '[^0-9]', ''))"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from the leftmost non-overlapping matches of `pattern`.

    `trigger` is a cheap prefilter on `text` that must be true whenever the pattern matches.
    `proof` is an optional validation predicate on `span.value`. If set, only matches that satisfy
    it are kept, and those are always redacted.
    """

    kind: str
    pattern: str
    trigger: str = "true"
    proof: str | None = None

    def spans(self) -> str:
        """Return SQL for the matches: `kind`, `start`, `end`, `value`, `before` and `after`.

        `before` and `after` hold the surrounding text. Spark does not expose match offsets, so
        they are computed as a prefix sum of the lengths of the matches and the gaps between them.
        """
        pattern = f"r'{self.pattern}'"
        matches = f"if({self.trigger}, regexp_extract_all(text, {pattern}, 0), array())"
        gaps = f"split(text, {pattern})"
        offset_deltas = (
            "transform(found, (value, at) -> length(gaps[at]) + length(value))"
        )
        spans = f"""transform({prefix_scan(offset_deltas, "try_add")}, (stop, at) -> named_struct(
            'kind', '{self.kind}', 'start', stop - length(found[at]), 'end', stop,
            'value', found[at], 'before', right(gaps[at], {CONTEXT_CHARS}),
            'after', left(gaps[at + 1], {CONTEXT_CHARS})))"""
        valid_spans = f"filter({spans}, span -> {self.proof or 'true'})"
        return let(
            "found",
            matches,
            f"if(size(found) = 0, array(), {let('gaps', gaps, valid_spans)})",
        )


_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT_PATTERN = r"(?: ?[\[(](?:at|AT|arroba)[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|DOT|punto)[\])] ?)"
_NUMBER_PATTERN = r"(?<![A-Za-z0-9])[+(]?(?=(?:[ ()./-]{0,2}[0-9]){6})[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+"

RULE_BASED_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        proof="true",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        proof=rf"span.value RLIKE r'^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$'",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        proof=f"{digit_count('span.value')} BETWEEN 13 AND 19 AND {passes_luhn('span.value')}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        proof=f"{digit_count('span.value')} BETWEEN 9 AND 15",
    ),
)

# A number can be a candidate for three kinds, which the model disambiguates from context. The most
# common formats also have dedicated patterns, so they still match when adjacent to other digits.
SCORED_GENERATORS = (
    CandidateGenerator("telephone", _NUMBER_PATTERN),
    CandidateGenerator(
        "telephone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}\b",
        "contains(text, '(')",
    ),
    CandidateGenerator("account", r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"),
    CandidateGenerator(
        "account",
        rf"\b[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[0-9]{{1,3}})?\b|{_NUMBER_PATTERN}",
    ),
    CandidateGenerator(
        "identity", rf"\b[A-Z]{{0,2}}[0-9]{{6,9}}-?[A-Z]?\b|{_NUMBER_PATTERN}"
    ),
    CandidateGenerator(
        "birthdate", r"(?<![0-9./-])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:])(?=[A-Fa-f:]*+[0-9])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}(?![\w:])",
        "contains(text, ':')",
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
        "contains(text, '[') OR contains(text, '(')",
    ),
    CandidateGenerator("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{12,}+"),
)

RULE_BASED_KINDS = tuple(generator.kind for generator in RULE_BASED_GENERATORS)
SCORED_KINDS = tuple(dict.fromkeys(generator.kind for generator in SCORED_GENERATORS))
# Prefilter: every generator needs one of these characters to match, and much prose has none.
ANY_TRIGGER = r"text RLIKE r'[0-9@(\[]'"


def candidate_spans(generators: tuple[CandidateGenerator, ...]) -> str:
    """Return SQL that concatenates the spans from all `generators`. `text` must be non-null."""
    return f"concat({', '.join(generator.spans() for generator in generators)})"
