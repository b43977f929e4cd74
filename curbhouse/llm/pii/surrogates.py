"""Generate keyed surrogate values that preserve the kind and format of PII entities."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    format_string,
    get,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from curbhouse.errors import JobError
from curbhouse.frames.basics import union_all
from curbhouse.functions.records import look_up, named
from curbhouse.llm.pii.detection import (
    dispatch_by_kind,
    iban_remainder,
    luhn_sum,
    detect_script,
)
from curbhouse.llm.pii.names import ALPHABETS, NAMES
from curbhouse.scratch import materialize

_MAX_PASSES = 24
_DRAWS_PER_RETRY = 8
_HMAC_BLOCK_SIZE = 64

_CLAIM_KEY = ["namespace", "surrogate"]


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``entity`` pair.

    Surrogates are unique and never equal a real entity. Candidates are derived from a keyed hash,
    and entities whose candidates collide are retried in the next pass. Candidates get longer from
    the third pass on, so formats with a small value space cannot be exhausted.

    An entity's surrogate is therefore stable across corpora unless a collision occurs.
    """
    entities = materialize(entities.select("kind", "entity").distinct())
    reserved = [entities.select(_namespace(), col("entity").alias("surrogate"))]
    pending, assigned = entities, []
    for pass_no in range(_MAX_PASSES):
        result = materialize(
            _claim_candidates(pending, union_all(reserved), key, pass_no)
        )
        assigned.append(result.filter(col("surrogate").isNotNull()))
        reserved.append(assigned[-1].select(_namespace(), "surrogate"))
        pending = result.filter(col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return union_all(assigned)
    raise JobError(
        f"There are too many entities of kind {pending.first().kind} to keep apart"
    )


def hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message`` as a lowercase hex string."""
    secret = key.encode()
    secret = sha256(secret).digest() if len(secret) > _HMAC_BLOCK_SIZE else secret

    def hash_with_key(pad: int, content: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in secret.ljust(_HMAC_BLOCK_SIZE, b"\0"))
        return sha2(concat(lit(padded_key), content), 256)

    return hash_with_key(0x5C, unhex(hash_with_key(0x36, message.cast("binary"))))


def _claim_candidates(
    pending: DataFrame, reserved: DataFrame, key: str, pass_no: int
) -> DataFrame:
    """Assign each pending entity its first candidate that survives collision checks, or null."""
    draws = sequence(lit(1), lit(_DRAWS_PER_RETRY if pass_no else 1))
    seed = hmac(key, concat_ws("\n", "kind", "entity", lit(pass_no), "draw"))
    assigned = (
        pending.withColumn("draw", explode(draws))
        .withColumn("seed", seed)
        .select(
            "*",
            _namespace(),
            _generate_candidate(key, extra=max(pass_no - 1, 0)).alias("surrogate"),
        )
        .groupBy(*_CLAIM_KEY)
        .agg(F.min(struct("draw", "seed", "kind", "entity")).alias("winner"))
        .join(reserved, _CLAIM_KEY, "left_anti")
        .groupBy("winner.kind", "winner.entity")
        .agg(*named(surrogate=min_by("surrogate", "winner.draw")))
    )
    return pending.join(assigned, ["kind", "entity"], "left")


def _namespace() -> Column:
    """Return the uniqueness namespace. All name kinds share one, as do both card kinds."""
    kind = col("kind")
    shared = when(kind.isin(*NAMES), "name").when(kind == "card_like", "card")
    return shared.otherwise(kind).alias("namespace")


def _generate_candidate(key: str, extra: int) -> Column:
    """Generate a value from ``seed`` in the format of ``entity``, extended by ``extra`` parts."""
    kind = col("kind")
    entity = col("entity")
    seed = col("seed")
    padded = concat(entity, lit("1" * extra))
    is_hex = entity.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    hex_candidate = _randomize_characters(
        padded, seed, lambda char: when(char != ":", digits + "abcdef")
    )
    candidates_by_kind = {
        "email": _generate_email(entity, seed, key, extra),
        "secret": when(~is_hex, _scramble_text(padded, seed))
        .when(entity == lower(entity), hex_candidate)
        .otherwise(upper(hex_candidate)),
        "card": _generate_card(padded, seed),
        "card_like": _generate_card(padded, seed, check_error=1),
        "iban": _generate_iban(padded, seed),
        "ssn": _randomize_characters(padded, seed, lambda _: lit("12345678")),
        "ipv4": _generate_ipv4(entity, seed, same_widths=not extra),
        "ipv6": hex_candidate,
        "phone": _randomize_characters(padded, seed, lambda _: lit("23456789")),
    }
    return dispatch_by_kind(kind, candidates_by_kind, _generate_name(kind, seed, extra))


def _generate_email(address: Column, seed: Column, key: str, extra: int) -> Column:
    """Generate an email address, mapping each domain consistently and preserving its TLD."""
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    return concat(
        _scramble_text(concat(local_part, lit("a" * extra + "@")), seed),
        _scramble_text(regexp_replace(domain, r"[^.]+$", ""), hmac(key, domain)),
        substring_index(domain, ".", -1),
    )


def _generate_card(number: Column, seed: Column, check_error: int = 0) -> Column:
    """Generate a card number whose Luhn check digit is offset by ``check_error``.

    The first digit is preserved because it identifies the card network.
    """
    middle = _scramble_text(substring(number, 2, length(number) - 2), seed)
    payload = concat(substring(number, 1, 1), middle)
    check_digit = pmod(check_error - luhn_sum(concat(payload, lit("0"))), 10)
    return concat(payload, check_digit.cast("string"))


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = substring(iban, 1, 2)
    account = _scramble_text(substr(iban, lit(5)), seed)
    check_digits = 98 - iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _generate_ipv4(address: Column, seed: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        low, high = lit(1), lit(254)
        if same_widths:
            low = element_at(lit([1, 10, 100]), length(octet))
            high = element_at(lit([9, 99, 254]), length(octet))
        return (low + _random_index(seed, position, high - low + 1)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _generate_name(kind: Column, seed: Column, extra: int) -> Column:
    """Pick a name of the same script, gender and name part, hyphenated with ``extra`` more."""
    pool = look_up(
        kind, {k: names.lower().split() for k, names in NAMES.items()}, "array<string>"
    )
    parts = [
        get(pool, _random_index(seed, lit(part), F.size(pool)))
        for part in range(1 + extra)
    ]
    return concat_ws("-", *parts)


def _scramble_text(text: Column, seed: Column) -> Column:
    """Replace digits with random digits, and letters with random ones of the same script and case."""

    def get_alphabet(char: Column) -> Column:
        letters = look_up(detect_script(char), ALPHABETS, "string")
        return (
            when(char.rlike(r"\p{N}"), digits)
            .when(char.rlike(r"\p{Lu}"), upper(letters))
            .when(char.rlike(r"\p{L}"), letters)
        )

    return _randomize_characters(text, seed, get_alphabet)


def _randomize_characters(
    text: Column, seed: Column, get_alphabet: Callable[[Column], Column]
) -> Column:
    """Resample each character from its alphabet, leaving it unchanged if the alphabet is null."""

    def randomize_char(char: Column, position: Column) -> Column:
        alphabet = get_alphabet(char)
        return coalesce(
            substring(alphabet, 1 + _random_index(seed, position, length(alphabet)), 1),
            char,
        )

    characters = regexp_extract_all(text, lit("(?s)."), lit(0))
    return array_join(transform(characters, randomize_char), "")


def _random_index(seed: Column, position: Column, size: Column) -> Column:
    return pmod(xxhash64(seed, position), size).cast("int")
