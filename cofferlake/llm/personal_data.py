"""Detect and mask PII: regexes find candidate spans, validators check them, and context words adjust the score.

Every pattern runs in linear time in the text length, so a very long run of letters or digits cannot stall a task.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cofferlake.llm.texts import apply_text_udf

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.4
CONTEXT_PENALTY = 0.1

# Context words that suggest a number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial tracking version".split()
)

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = "0123456789"
# The space between IBAN groups. The lookahead excludes words that often follow an IBAN and resemble another group.
_IBAN_SEPARATOR = r" (?!(?:BANK|BIC|EUR|IBAN)\b)"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in text.split("."))
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _passes_mod_97(text: str) -> bool:
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return (
        len(set(text)) >= 10
        and len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", text)) >= 3
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one PII type.

    Attributes:
        pattern: Regex for non-overlapping candidate spans, leftmost first. Parts of a rejected match are not retried.
        confirm: Validator that applies a checksum or range check to a candidate span.
        score: Base score of a validated span. Nearby `context` words add `CONTEXT_BOOST`, and nearby
            `NEGATIVE_CONTEXT_WORDS` subtract `CONTEXT_PENALTY`.
        telltales: Prefilter characters. Every match contains at least one, so texts with none are skipped.
        opening_run: Character class of the pattern's leading run. Matching is tried once per run, not per character.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    telltales: str = _DIGITS
    opening_run: str = ""

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield `(kind, start, end, score)` for each validated match."""
        if not any(char in text for char in self.telltales):
            return
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<![{self.opening_run}]){self.pattern}")
            if self.opening_run
            else regex
        )
        end = 0
        while match := regex.match(text, end) or run_start_regex.search(text, end):
            start, end = match.span()
            if self.confirm(match[0]):
                context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                yield self.kind, start, end, self._score(
                    set(_LETTERS.findall(context_text.lower()))
                )

    def _score(self, context_words: set[str]) -> float:
        has_boost = bool(context_words.intersection(self.context.split()))
        has_penalty = bool(context_words & NEGATIVE_CONTEXT_WORDS)
        return round(
            min(1.0, self.score + CONTEXT_BOOST * has_boost)
            - CONTEXT_PENALTY * has_penalty,
            6,
        )


# The first six types meet the default threshold in any context. The last three need a context boost.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "contact email mail mailto write",
        telltales="@",
        opening_run="A-Za-z0-9._%+-",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _is_ip,
        0.6,
        "address client host ip login server",
        opening_run="0-9",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        0.7,
        "amex card credit debit mastercard payment visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.6,
        "call fax mobile phone tel",
        telltales="+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}"
        rf"(?:[A-Z0-9]{{11,30}}|(?:{_IBAN_SEPARATOR}[A-Z0-9]{{4}}){{2,8}}(?:{_IBAN_SEPARATOR}[A-Z0-9]{{1,3}})?)\b",
        _passes_mod_97,
        0.8,
        "account bank iban transfer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
        telltales=":",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.3,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _is_phone,
        0.3,
        "call fax mobile phone tel",
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_/+-]{20,}",
        _looks_random,
        0.3,
        "apikey bearer key passwd password secret token",
        opening_run="A-Za-z0-9_/+-",
    ),
)


def find_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, threshold: float = 0.5
) -> list[tuple[str, int, int, float]]:
    """Return the spans scoring at least `threshold`, sorted by start offset and then by recognizer order."""
    spans = [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span[3] >= threshold
    ]
    return sorted(spans, key=lambda span: span[1])


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `spans` column with the `(kind, start, end, score)` of each PII match in `text`.

    Offsets are in code points and `end` is exclusive. Spans of different types may overlap.
    A null or empty text has no spans. No shuffle is needed.
    """
    spans_schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(
        "spans",
        apply_text_udf(
            lambda text: find_spans(text, recognizers, threshold), spans_schema, "text"
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace PII in `text` with placeholders like `<EMAIL>`. Overlapping spans share the first span's placeholder."""

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in find_spans(text, recognizers, threshold):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn("text", apply_text_udf(mask_text, "string", "text"))
