"""Detect PII in text and resolve which mentions refer to the same entity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from curbhouse.llm.pii.names import ALPHABETS, FEMALE_ENDINGS, NAMES, TITLES

_BEGIN = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_FOUR_YEARS = r"(?:(?:19|20)\d\d[ -]){3}(?:19|20)\d\d"
_CREDENTIAL_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?|: ?)["']?"""
)
_SECRET_VALUE_CHAR = r"""[^\s"',;&]"""
_NAME = r"\p{Lu}(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"

# Regex for each kind of PII. If several match, the first takes precedence, subject to validation.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": (
        r"AKIA[A-Z0-9]{16}|(?:gh[pousr]_|sk-)[A-Za-z0-9]{20,}"
        rf"""|(?=[PpSsTtAa]){_CREDENTIAL_LABEL}(?:(?<=[="'])|(?={_SECRET_VALUE_CHAR}{{0,30}}\d))"""
        rf"{_SECRET_VALUE_CHAR}{{6,}}(?<![.)])"
    ),
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    "card_like": rf"(?=\d)(?<!\d[.,])(?!{_FOUR_YEARS})\d{{4}}(?:\d{{12}}|(?:[ -]\d{{4}}){{3}})",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
    "ssn": r"(?!000|666|9)\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": (
        rf"(?=[0-9A-Fa-f]{{4}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?=[A-Fa-f:]{{0,38}}\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
    ),
    "phone": (
        r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){7,13}\d)"
    ),
}

# Non-identifying prefixes of a mention: a label, an issuer or a country code.
_PREFIXES = {
    "secret": rf"AKIA|gh[pousr]_|sk-|{_CREDENTIAL_LABEL}",
    "phone": r"\+[17]|\+\d{2,3}(?=[ .(-])|\+\d\d|1(?=(?:\D*\d){10}$)",
}

# PII kinds in which spaces, dashes and brackets are formatting rather than part of the entity.
FORMATTED_KINDS = ("card", "card_like", "iban", "ssn", "phone")


def may_contain_pii(text: Column) -> Column:
    """Check for possible PII. False if the text is null or :func:`mention_pattern` has no match."""
    pattern = _regex_alternation([*PATTERNS.values(), _person_pattern()])
    return coalesce(text.rlike(f"{_BEGIN}{pattern}{_END}"), lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches the PII mentions in ``text``.

    Person names are detected by a title or a common given name. Each word of a detected name is
    then matched anywhere in the text, including on its own or in uppercase.
    """
    people = regexp_extract_all(text, lit(f"{_BEGIN}{_person_pattern()}{_END}"), lit(0))
    words = regexp_extract_all(
        array_join(people, " "), lit(_BEGIN + _NAME + _END), lit(0)
    )
    names = array_except(words, lit(TITLES.split()))
    variants = sort_array(
        concat(names, transform(names, lambda name: upper(name))), False
    )
    alternatives = concat_ws("|", lit(_regex_alternation(PATTERNS.values())), variants)
    return concat(lit(f"{_BEGIN}(?:"), alternatives, lit(f"){_END}"))


def classify_mention(mention: Column, card_likes: bool) -> Column:
    """Return the mention's kind, a key of ``PATTERNS`` or ``NAMES``, or null if its checksum fails.

    With ``card_likes``, 16-digit numbers that are not valid cards are classified as ``card_like``.
    """

    def matches_pattern(name: str) -> Column:
        return mention.rlike(f"^(?:{PATTERNS[name]})$")

    card_like = when(lit(card_likes) & matches_pattern("card_like"), "card_like")
    passes_luhn = luhn_sum(regexp_replace(mention, r"\D", "")) % 10 == 0
    validated_kinds = {
        "card": when(passes_luhn, "card").otherwise(card_like),
        "card_like": card_like,
        "iban": when(iban_remainder(replace(mention, lit(" "))) == 1, "iban"),
    }
    kind = _classify_name(mention)
    for name in reversed(PATTERNS):
        kind = when(matches_pattern(name), validated_kinds.get(name, name)).otherwise(
            kind
        )
    return kind


def preserved_prefix(kind: Column, mention: Column) -> Column:
    """Extract the prefix of the mention that replacement leaves unchanged."""
    prefixes = {
        k: regexp_extract(mention, f"^(?:{p})", 0) for k, p in _PREFIXES.items()
    }
    return dispatch_by_kind(kind, prefixes, lit(""))


def normalize_entity(kind: Column, body: Column) -> Column:
    """Return the canonical entity key for ``body``, a mention without its preserved prefix."""
    return (
        when(kind.isin(*FORMATTED_KINDS), regexp_replace(body, "[^0-9A-Z]", ""))
        .when(kind == "secret", body)
        .otherwise(F.lower(body))
    )


def dispatch_by_kind(
    kind: Column, cases: Mapping[str, Column], otherwise: Column
) -> Column:
    """Build a CASE WHEN expression on ``kind``. Only the matching branch is evaluated."""
    for name, value in cases.items():
        otherwise = when(kind == name, value).otherwise(otherwise)
    return otherwise


def detect_script(text: Column) -> Column:
    """Return the script of the first character as a key of ``ALPHABETS``, defaulting to Latin."""
    return coalesce(
        *(when(text.rlike(rf"^\p{{Is{script}}}"), script) for script in ALPHABETS),
        lit("Latin"),
    )


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, digits, "0246813579")
        )

    terms = transform(split(reverse(number), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, digit: total + digit.try_cast("int"))


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = position(character, lit(digits + ascii_uppercase)) - 1
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _classify_name(word: Column) -> Column:
    lower = F.lower(word)
    given_name_cases = [
        when(lower.isin(names.lower().split()), kind)
        for kind, names in NAMES.items()
        if kind.endswith("given")
    ]
    is_female = lower.rlike(f"{_regex_alternation(FEMALE_ENDINGS.split())}$") & (
        detect_script(word) != "Latin"
    )
    family_kind = when(is_female, "/female family").otherwise("/family")
    return coalesce(*given_name_cases, concat(detect_script(word), family_kind))


def _person_pattern() -> str:
    """Build the person name regex. The lookahead skips the long alternations for most words."""
    given_names = _regex_alternation(
        name for kind in NAMES if kind.endswith("given") for name in NAMES[kind].split()
    )
    titled = rf"(?:{_regex_alternation(TITLES.split())}\.? ){{1,3}}{_NAME}(?: {_NAME})?"
    untitled = rf"(?:{given_names} ){{1,3}}(?:\p{{Lu}}\. )?{_NAME}"
    return rf"(?=[\p{{L}}-]{{2,12}}+\.? \p{{Lu}})(?:{titled}|{untitled})"


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"
