"""Candidate generation and feature extraction for PII spans.

Everything is built as SQL strings. The patterns use lookbehinds and possessive quantifiers so that
they run in linear time and do not overflow the stack on long runs of letters or digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from starsieve.functions.text import bind_variables
from starsieve.llm.expressions import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_MARKER = "\\u0001"
_CONTEXT_CHARS = 40
_DIGITS = "regexp_replace(found.value, '[^0-9]+', '')"
_LUHN_SQL = f"""aggregate(
    transform(
        regexp_extract_all(reverse(found.value), '[0-9]', 0),
        (digit, place) -> int(IF(place % 2 = 0, digit, translate(digit, '123456789', '246813579')))
    ),
    0L,
    (total, digit) -> total + digit
) % 10 = 0"""


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates for one kind of PII.

    ``needs`` is a cheap prefilter on the text (``plain``) that must hold whenever there is a match.
    A match that satisfies ``proof`` is always treated as PII, regardless of the classifier score.
    """

    kind: str
    pattern: str
    needs: str
    proof: str = "false"

    def candidates(self) -> str:
        delimited = f"regexp_replace(plain, r'{self.pattern}', '{_MARKER}$0{_MARKER}')"
        match_struct = f"""struct(
            {PII_KINDS.index(self.kind)} AS kind,
            stops[at - 1] AS start,
            stops[at] AS stop,
            pieces[at] AS value,
            right(pieces[at - 1], {_CONTEXT_CHARS}) AS before,
            left(pieces[at + 1], {_CONTEXT_CHARS}) AS after
        )"""
        matches = bind_variables(
            f"transform(filter(sequence(0, size(pieces) - 1), at -> at % 2 = 1), at -> {match_struct})",
            pieces=f"split({delimited}, '{_MARKER}')",
            stops=prefix_scan("transform(pieces, piece -> length(piece))"),
        )
        flagged_matches = f"transform({matches}, found -> struct(found AS found, {self.proof} AS certain))"
        return f"IF({self.needs}, {flagged_matches}, array())"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_SYMBOL = r"\x20?[\[(](?i:{})[\])]\x20?"
_AT = _OBFUSCATED_SYMBOL.format("at")
_DOT = _OBFUSCATED_SYMBOL.format("dot")

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(signs, '@')",
        proof="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="digits >= 4",
        proof=r"forall(split(found.value, r'\.'), n -> coalesce(try_cast(n AS int), 256) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        needs="digits >= 12",
        proof=f"length({_DIGITS}) <= 19 AND {_LUHN_SQL}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="digits >= 2 AND contains(plain, '+')",
        proof=f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
    # Looser formats, and values that the patterns above miss by overmatching into adjacent text.
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
        needs=r"signs RLIKE r'[\[(]'",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        needs="signs LIKE '%:%:%'",
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}(?:[\x20-]\d{4}){3}|\d{4}[\x20-]\d{6}[\x20-]\d{5})(?!\d)",
        needs="digits >= 13",
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[\x20./-]?\d{3,4}){2}(?!\d)",
        needs="digits >= 8",
    ),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)", needs="digits >= 9"),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?\d{1,3})?\b",
        needs="digits >= 2",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+={0,2}",
        needs="digits >= 1",
    ),
    CandidateGenerator(
        "secret",
        r"(?<=[=:]\x20?[\x22\x27]?)[^\s\x22\x27,;=:]{6,}+",
        needs="signs RLIKE '[=:]'",
    ),
)

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII value.
_PII_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|ipv6|host|address|client|login",
    "card": "card|visa|mastercard|amex|payment|paid|cc",
    "phone": "phone|telephone|tel|mobile|cell|fax|call|dial",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|bank|account|transfer",
    "secret": "token|secret|key|apikey|password|passwd|pwd|bearer|auth|credentials?",
}
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|item|ticket|ref|reference|version|build|"
    "commit|sha|sha1|sha256|md5|checksum|hash|uuid|timestamp|total|population|section|page"
)


def _preceded_by_keyword(keywords: str) -> str:
    return rf"found.before RLIKE r'(?i)(?<![a-z])(?:{keywords})(?![a-z])\W*+(?:\w++\W*+){{0,3}}\z'"


def _count_chars(char_class: str) -> str:
    return f"length(regexp_replace(found.value, r'[^{char_class}]+', ''))"


FEATURES = {
    **{
        f"is_{kind}": f"found.kind = {kind_id}"
        for kind_id, kind in enumerate(PII_KINDS)
    },
    "length": "length(found.value)",
    "digits": _count_chars("0-9"),
    "capitals": _count_chars("A-Z"),
    "small_letters": _count_chars("a-z"),
    "spaces": _count_chars(r"\x20"),
    "dots": _count_chars("."),
    "dashes": _count_chars("_-"),
    "slashes": _count_chars("/"),
    "digit_runs": "regexp_count(found.value, '[0-9]+')",
    "luhn": _LUHN_SQL,
    "dialled": "found.value RLIKE '^[+(0]'",
    "hexadecimal": "found.value RLIKE '^[0-9A-Fa-f]+$'",
    "vendor_prefix": "found.value RLIKE '^(AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-|eyJ)'",
    "thousands": r"found.value RLIKE r'^[1-9]\d{0,2}(?:[\x20.]\d{3})++$'",
    "cue": "CASE found.kind {} END".format(
        " ".join(
            f"WHEN {PII_KINDS.index(kind)} THEN {_preceded_by_keyword(keywords)}"
            for kind, keywords in _PII_KEYWORDS.items()
        )
    ),
    "other_cue": _preceded_by_keyword(_NON_PII_KEYWORDS),
    "assigned": r"found.before RLIKE r'[=:]\x20?[\x22\x27]?\z'",
    "joined_before": r"found.before RLIKE r'(?:\w|\d[.,-]|/)\z'",
    "joined_after": r"found.after RLIKE r'^(?:\w|[.,-]\d)'",
    "among_numbers": r"found.before RLIKE r'\d\x20\z' OR found.after RLIKE r'^\x20\d'",
    "unit": r"found.after RLIKE r'(?i)^\x20?(?:€|(?:eur|usd|km|kg|ms|bytes|people|units)\b)'",
}


def candidates(text: str) -> str:
    """Return SQL for all candidate spans in a non-null text. Candidates may overlap.

    Each has a ``kind`` (an index into ``PII_KINDS``), a ``start`` and an exclusive ``stop`` in code
    points, a ``certain`` flag and a ``features`` array.
    """
    features = ", ".join(f"int({feature})" for feature in FEATURES.values())
    candidate_struct = bind_variables(
        f"""struct(
            found.kind AS kind, found.start AS start, found.stop AS stop,
            proposal.certain AS certain, array({features}) AS features
        )""",
        found="proposal.found",
    )
    candidate_arrays = ", ".join(
        generator.candidates() for generator in CANDIDATE_GENERATORS
    )
    return bind_variables(
        f"transform(concat({candidate_arrays}), proposal -> {candidate_struct})",
        # Matches are delimited by a control character, so replace any existing occurrences first.
        plain=f"replace({text}, '{_MARKER}', '\\u0002')",
        signs=r"regexp_replace(plain, r'[^0-9@=:(\[]+', '')",
        digits="regexp_count(signs, '[0-9]')",
    )
