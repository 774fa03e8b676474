"""PII pseudonymization with format-preserving surrogate values, using only built-in Spark functions.

An entity is identified by its kind and canonical value, so "555-010-0199" and "(555) 010 0199" are the same entity. Its
surrogate is generated character by character from an HMAC of that value: digits map to digits, letters map to vowels or
consonants of the same script, and check digits are recomputed. Surrogates that collide with each other or with any real
value in the corpus are regenerated until they are unique. Each mention is then replaced with its entity's surrogate,
preserving the mention's punctuation and case.

Listed names are mapped through a keyed cyclic permutation of their group, which preserves gender and script and cannot
collide. The key appears in query plans, so treat Spark's event logs as being as sensitive as the key.
"""

import hashlib
import hmac
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from placeflow.functions.values import typed_lit, evaluate_once
from placeflow.llm.entities import NUMBERS, Names, classify_mention, mention_pattern
from placeflow.llm.frames import select_texts
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join

# Replacement alphabets by character class; the first match applies. Combining marks are dropped, other characters kept.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "山川田中木林本村石井大小",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהלמנסרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलस",
    r"\p{IsThai}": "กคงจดตนบมรลส",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Suffixes preserved in a surrogate: top-level domains and gendered surname endings.
PRESERVED_SUFFIX = (
    r"(?:\.[^.@]+|(?<=..)(?:ова?|ева?|ина?|ский|ская|ος|ης|ου|ski|ska|ová))$"
)
# Number of failed attempts after which a length is considered exhausted and surrogates grow by one character.
DRAWS_PER_LENGTH = 4
MAX_ATTEMPTS = 64
MAX_BROADCAST_BYTES = 32 << 20

_ALPHABETIC_KINDS = ("email", "surname")
_HEX_NUMBER = "(?i)[1-9a-f][0-9a-f]*"


def replace_personal_data(
    documents: DataFrame, key: str | None, names: Names = Names()
) -> DataFrame:
    """Replace PII with surrogates and return (`doc_id`, `text`, `n_entities`, `kinds`).

    `text` is the rewritten text, `n_entities` is its number of mentions, and `kinds` lists their kinds in order.

    Each entity gets a unique surrogate that is consistent across documents. On a collision, the entity with the smaller
    value keeps the surrogate. Text without mentions is unchanged, and null text becomes empty. Long texts are rewritten
    in full, and duplicate rows are rewritten identically. Rows with a null id and extra columns are ignored. Empty
    input returns no rows.

    If no `key` is given, one is derived from all the real values found. This is deterministic across runs, and only
    someone who knows or can guess all of those values can compute it. Pass a key for small corpora, or to keep
    surrogates consistent across corpora.
    """
    texts = select_texts(documents).select(
        "doc_id", col("text").cast("string"), xxhash64("text").alias("version")
    )
    with_pattern = texts.withColumn("pattern", mention_pattern(col("text"), names))
    matches = posexplode(regexp_extract_all("text", col("pattern"), 0)).alias(
        "place", "mention"
    )
    mentions = materialize(
        _canonicalize_mentions(with_pattern.select("doc_id", "version", matches), names)
    )
    entities = materialize(mentions.select("kind", "value").distinct())
    key = key or str(
        tuple(
            entities.agg(
                *(bit_xor(xxhash64(lit(seed), "value")) for seed in range(4))
            ).first()
        )
    )
    unlisted_entities = entities.filter(~col("kind").isin("given_name", "korean_name"))
    with_surrogates = salted_join(
        mentions,
        assign_surrogates(unlisted_entities, key),
        ["kind", "value"],
        "left",
        salt_by="doc_id",
    )
    edit = struct(
        "place",
        "kind",
        _format_surrogate(_name_cycles(key, names)).alias("replacement"),
    )
    edits = materialize(
        with_surrogates.groupBy("doc_id", "version").agg(
            sort_array(collect_set(edit)).alias("edits")
        )
    )
    edit_bytes = mentions.select(F.sum(octet_length("mention") + 128)).first()[0] or 0
    joined = texts.join(
        broadcast(edits) if edit_bytes <= MAX_BROADCAST_BYTES else edits,
        ["doc_id", "version"],
        "left",
    )
    rewritten = _interleave(
        split("text", mention_pattern(col("text"), names)), col("edits.replacement")
    )
    kinds = coalesce("edits.kind", array().cast("array<string>"))
    return joined.select(
        "doc_id",
        when(col("edits").isNull(), col("text")).otherwise(rewritten).alias("text"),
        size(kinds).cast("bigint").alias("n_entities"),
        kinds.alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a `surrogate` that collides with no other surrogate or real value of the same kind.

    `entities` must be materialized and contain distinct (`kind`, `value`) rows.
    """
    pending = entities
    assigned = []
    num_pending = entities.count()
    reserved = entities.select(
        "kind", lit(None).cast("string").alias("value"), col("value").alias("surrogate")
    )
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed", _hmac_sha256(key, concat_ws(":", "kind", lit(attempt), "value"))
        )
        candidates = seeded.select(
            "kind",
            "value",
            _generate_surrogate(attempt // DRAWS_PER_LENGTH).alias("surrogate"),
        )
        by_surrogate = candidates.union(reserved).groupBy("kind", "surrogate")
        by_surrogate = by_surrogate.agg(
            F.min("value").alias("value"),
            bool_or(col("value").isNull()).alias("is_taken"),
        )
        assigned.append(
            materialize(
                by_surrogate.filter("not is_taken").select("kind", "value", "surrogate")
            )
        )
        num_pending -= assigned[-1].count()
        if not num_pending:
            return reduce(DataFrame.union, assigned)
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        reserved = reserved.union(
            assigned[-1].withColumn("value", lit(None).cast("string"))
        )
    raise ValueError(
        f"{num_pending:,} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def _canonicalize_mentions(mentions: DataFrame, names: Names) -> DataFrame:
    """Add each mention's `kind`, preserved `prefix` (a phone country code), and the canonical `value` of the rest."""
    mentions = mentions.withColumn("kind", classify_mention(col("mention"), names))
    country_code = regexp_extract("mention", r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)", 0)
    mentions = mentions.withColumn(
        "prefix", when(col("kind") == "phone", country_code).otherwise("")
    )
    value = (
        when(col("kind") == "ip_address", regexp_replace("mention", r"\b0+(?=\d)", ""))
        .when(col("kind") == "ipv6_address", _expand_ipv6(col("mention")))
        .when(
            col("kind").isin("iban", *NUMBERS),
            regexp_replace(_strip_prefix(), "[^0-9A-Z]", ""),
        )
        .otherwise(col("mention"))
    )
    return mentions.withColumn("value", lower(value))


def _expand_ipv6(address: Column) -> Column:
    zero_groups = repeat(lit("0:"), 8 - regexp_count(address, lit(r"\w+")))
    return regexp_replace(
        replace(address, lit("::"), concat(lit(":"), zero_groups)), r"\b0+(?=\w)", ""
    )


def _strip_prefix() -> Column:
    return substr("mention", length("prefix") + 1)


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) of `message`, keyed with the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _name_cycles(key: str, names: Names) -> dict[str, str]:
    successors = {}
    for group in names.groups:
        cycle = sorted(
            group, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return successors


def _split_chars(text: Column | str) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _interleave(first: Column, second: Column) -> Column:
    """Interleave two string arrays and concatenate the result into one string."""
    return array_join(
        zip_with(first, second, lambda left, right: concat_ws("", left, right)), ""
    )


def _random_index(position: Column, choices: Column | int) -> Column:
    return pmod(xxhash64("seed", position), lit(choices)).cast("int")


def _randomize_chars(text: Column) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(when(char.rlike(pattern), chars) for pattern, chars in ALPHABETS.items()),
            char,
        )
        return substring(alphabet, _random_index(position, length(alphabet)) + 1, 1)

    return array_join(
        transform(_split_chars(regexp_replace(text, r"\p{M}", "")), replace_char), ""
    )


def _generate_surrogate(extra_length: int) -> Column:
    """Generate a canonical value of the row's kind from its `seed`, `extra_length` characters longer than `value`."""
    value, kind = col("value"), col("kind")
    suffix = when(
        kind.isin(*_ALPHABETIC_KINDS), regexp_extract(value, PRESERVED_SUFFIX, 0)
    ).otherwise("")
    stem = F.left(value, length(value) - length(suffix))
    padding = when(
        kind.isin(*_ALPHABETIC_KINDS), ("an" * extra_length)[:extra_length]
    ).otherwise("0" * extra_length)

    def build_for_kind(randomized: Column) -> Column:
        return (
            when(
                kind == "ip_address", _generate_ipv4(value, any_width=extra_length > 0)
            )
            .when(
                kind == "ipv6_address",
                _generate_ipv6(value, any_width=extra_length > 0),
            )
            .when(
                kind == "card",
                _with_luhn_digit(
                    concat(F.left(value, lit(1)), substr(randomized, lit(3)))
                ),
            )
            .when(
                kind == "iban",
                _build_iban(F.left(value, lit(2)), substr(randomized, lit(5))),
            )
            .otherwise(concat(randomized, suffix))
        )

    return evaluate_once(_randomize_chars(concat(stem, padding)), build_for_kind)


def _generate_ipv4(value: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _random_index(position, 256)
        minimum, choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return minimum + _random_index(position, choices)

    return array_join(
        transform(split(value, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _generate_ipv6(value: Column, any_width: bool) -> Column:
    """Generate an IPv6 surrogate, keeping the first group (address type) and zero groups, which a mention may omit."""

    def randomize_group(group: Column, position: Column) -> Column:
        minimum = (
            lit(0x1000) if any_width else F.pow(lit(16), length(group) - 1).cast("int")
        )
        return when((position == 0) | (group == "0"), group).otherwise(
            lower(F.hex(minimum + _random_index(position, 15 * minimum)))
        )

    return array_join(transform(split(value, ":"), randomize_group), ":")


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(_split_chars(reverse(digits)), weight_digit), lit(0), operator.add
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country_code: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_chars(concat(account, country_code, lit("00"))), lit(0), update_mod97
    )
    return concat(country_code, format_string("%02d", 98 - remainder), account)


def _format_surrogate(name_mapping: dict[str, str]) -> Column:
    """Format the `surrogate` to match the punctuation and case of the `mention`."""
    mention = col("mention")
    surrogate = col("surrogate")
    kind = col("kind")
    name_lookup = typed_lit(name_mapping, "map<string, string>")

    def match_case(char: Column, position: Column) -> Column:
        return when(
            substring(mention, position + 1, 1).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    punctuated = _interleave(
        split(_strip_prefix(), "[0-9A-Z]"), _split_chars(upper(surrogate))
    )
    ipv6 = _interleave(
        split(mention, _HEX_NUMBER), regexp_extract_all(surrogate, lit(_HEX_NUMBER), 0)
    )
    ipv6 = regexp_replace(ipv6, r"\b0+(?=\w{4})", "")
    family_name = F.left(mention, lit(1))
    given_name = substr(mention, lit(2))
    return (
        when(kind == "given_name", name_lookup[mention])
        .when(
            kind == "korean_name",
            concat(name_lookup[family_name], name_lookup[given_name]),
        )
        .when(
            kind.isin(*_ALPHABETIC_KINDS),
            array_join(transform(_split_chars(surrogate), match_case), ""),
        )
        .when(kind == "ip_address", surrogate)
        .when(
            kind == "ipv6_address",
            when(mention.rlike("[A-F]"), upper(ipv6)).otherwise(ipv6),
        )
        .otherwise(concat("prefix", punctuated))
    )
