"""Extract rule-based PII matches and candidate identifiers from a single text."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Kind assigned to any span that is not a direct rule match.
IDENTIFIER = "identifier"


class Span(NamedTuple):
    """A text range in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class PiiRule(NamedTuple):
    """Detection rule for one kind of PII: leftmost matches of `pattern`, validated by `accepts`."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[str], bool]


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]+", "", found)


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in found.split("."))
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_sum = sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )
    return luhn_sum % 10 == 0


# Each pattern runs in linear time. The email pattern also consumes long words that are not part of an address, which
# would otherwise be rescanned from every character.
RULES = (
    PiiRule(
        "email",
        re.compile(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]{24,}"
        ),
        lambda found: "@" in found,
    ),
    PiiRule(
        "ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address
    ),
    PiiRule("card", re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    PiiRule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
)
RULE_KINDS = tuple(rule.kind for rule in RULES)

_UNSPACED_CARD_RULE = PiiRule("card", re.compile(r"[0-9]{13,}"), _is_card_number)

# Matches a run of identifier characters. Digit groups separated by spaces or parentheses form a single match.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9@._%+:-])[A-Za-z._%+:-]*+[0-9@][A-Za-z0-9@._%+:-]*+"
    r"(?:(?<=[0-9])[ ()]{1,2}[0-9][A-Za-z0-9@._%+:-]*+)*"
)
_CANDIDATE_PART_PATTERN = re.compile(r"[^ ()]+")
_CANDIDATE_MIN_LENGTH = 7
_CANDIDATE_MIN_DIGITS = 3

# Matches a long value after `=` or `:` that is not a function call, a subscript or the start of an email address.
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[:=]>?\s*+\\?["'`]?([A-Za-z0-9_+/.~-]{16,}+=*+)(?![(\[@])"""
)
_SECRET_NAME_PATTERN = re.compile(
    r"""(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[ _-]?key)[\s\\"'`\]:=>]*+\Z"""
)

# Matches a word with its leading whitespace and punctuation. Every span contains a word character and very long words
# are split, so extracting the context of all spans takes time linear in the text length.
_NEXT_WORD_PATTERN = re.compile(r"([^\w@]*+[\w@]{0,48}+)")
_NEXT_TWO_WORDS_PATTERN = re.compile(_NEXT_WORD_PATTERN.pattern * 2)
_CONTEXT_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_MASK_CHAR = "\0"


def rule_spans(text: str, rules: Iterable[PiiRule] = RULES) -> list[Span]:
    """Return validated matches ordered by rule, then by start offset. Matches from different rules may overlap."""
    return [
        Span(rule.kind, *match.span())
        for rule in rules
        for match in rule.pattern.finditer(text)
        if rule.accepts(match[0])
    ]


def replace_spans(
    text: str, spans: Iterable[Span], replacement: Callable[[Span], str]
) -> str:
    """Replace each span in `text`. When spans overlap, the later one is trimmed to the part not yet replaced."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [
                text[cursor : span.start],
                replacement(span._replace(start=max(cursor, span.start))),
            ]
            cursor = span.end
    return "".join([*parts, text[cursor:]])


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    return replace_spans(text, spans, lambda span: _MASK_CHAR * (span.end - span.start))


def _words_before(text: str, end: int) -> tuple[str, str]:
    """Return the lowercased one-word and two-word contexts that end at offset `end`."""
    lookback = 64
    while (
        match := _NEXT_TWO_WORDS_PATTERN.match(text[max(0, end - lookback) : end][::-1])
    ).end() == lookback:
        lookback *= 2
    return match[1][::-1].lower(), match[0][::-1].lower()


def _find_secret_spans(text: str) -> Iterator[Span]:
    """Yield spans of long values that contain digits and are assigned to names like `token`, `password` or `api_key`."""
    for match in _ASSIGNED_VALUE_PATTERN.finditer(text):
        value = match[1].rstrip(".")
        start = match.start(1)
        if len(
            _extract_digits(value)
        ) >= _CANDIDATE_MIN_DIGITS and _SECRET_NAME_PATTERN.search(
            _words_before(text, start)[1]
        ):
            yield Span(IDENTIFIER, start, start + len(value))


def _find_seed_spans(text: str) -> list[Span]:
    """Return rule matches, additional matches found after masking earlier ones, and named secrets.

    The extra passes are needed because two adjacent numbers match as one, which then fails validation.
    """
    seeds = rule_spans(text)
    if re.search("[0-9] [0-9]", text):
        for rules in ([_UNSPACED_CARD_RULE], RULES):
            seeds += [
                span._replace(kind=IDENTIFIER)
                for span in rule_spans(_mask_spans(text, seeds), rules)
            ]
    seen_ranges = {(span.start, span.end) for span in seeds}
    return seeds + [
        span
        for span in _find_secret_spans(text)
        if (span.start, span.end) not in seen_ranges
    ]


def _find_candidate_spans(matches: Iterable[re.Match]) -> Iterator[Span]:
    for match in matches:
        candidate = match[0].strip(".:-")
        if len(candidate) >= _CANDIDATE_MIN_LENGTH and (
            "@" in candidate or len(_extract_digits(candidate)) >= _CANDIDATE_MIN_DIGITS
        ):
            start = match.start() + match[0].index(candidate)
            yield Span(IDENTIFIER, start, start + len(candidate))


def _split_candidate_span(text: str, span: Span) -> list[Span]:
    """Split a multi-part number into individual candidates, since it could be a list of identifiers."""
    return [
        part
        for part in _find_candidate_spans(
            _CANDIDATE_PART_PATTERN.finditer(text, span.start, span.end)
        )
        if part != span
    ]


def context_patterns(text: str, span: Span) -> list[str]:
    """Build patterns from the one or two words before a span and the nearest word or punctuation on both sides.

    `{}` is the placeholder for the span, and every pattern contains a letter. Intervening punctuation is kept but does
    not count as a word, so quoted values also get patterns.
    """
    left_unigram, left_bigram = map(
        _CONTEXT_TOKEN_PATTERN.findall, _words_before(text, span.start)
    )
    right_unigram = _CONTEXT_TOKEN_PATTERN.findall(
        _NEXT_WORD_PATTERN.match(text, span.end)[0].lower()
    )
    contexts = (
        [*left_unigram, "{}"],
        [*left_bigram, "{}"],
        [*left_unigram, "{}", *right_unigram],
        [*left_unigram[-1:], "{}", *right_unigram[:1]],
    )
    return sorted(
        pattern
        for pattern in set(map(" ".join, contexts))
        if any(map(str.isalpha, pattern))
    )


def _hash_value(value: str) -> int:
    return xxh64_intdigest(value.encode()) - 2**63


def instance_hash(value: str) -> int:
    """Return the case-insensitive hash that represents an identifier in the pattern-instance graph."""
    return _hash_value(value.lower())


def find_mentions(text: str) -> list[dict]:
    """Return seed and candidate mentions, with `instance` and `patterns` hashed so that no raw PII is stored.

    A multi-part number is emitted both whole and as individual parts, which inherit its patterns.
    """

    def hash_patterns(span: Span) -> list[int]:
        return list(map(_hash_value, context_patterns(text, span)))

    def build_mention(
        span: Span, patterns: list[int], is_seed: bool = False, is_part: bool = False
    ) -> dict:
        instance = instance_hash(text[span.start : span.end])
        return span._asdict() | {
            "is_seed": is_seed,
            "is_part": is_part,
            "instance": instance,
            "patterns": patterns,
        }

    seeds = _find_seed_spans(text)
    mentions = [
        build_mention(span, hash_patterns(span), is_seed=True) for span in seeds
    ]
    for span in _find_candidate_spans(
        _CANDIDATE_PATTERN.finditer(_mask_spans(text, seeds))
    ):
        patterns = hash_patterns(span)
        mentions += [
            build_mention(span, patterns),
            *(
                build_mention(part, patterns, is_part=True)
                for part in _split_candidate_span(text, span)
            ),
        ]
    return mentions
