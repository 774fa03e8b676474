"""Detect personally identifiable information (PII) in text using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-f]{1,4}"
_LOCAL_PART_CHAR = r"[\p{L}\p{M}\p{N}._%+-]"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{M}\p{N}])"
_NUMBER_END = r"(?![\p{L}\p{N}]|[.-]\d)"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)?"

# PII formats as Java regular expressions. The first pattern that matches a mention determines its entity type.
EMAIL = (
    r"(?!\p{M})"
    + _LOCAL_PART_CHAR
    + r"++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++){1,8}"
)
# Match only global, private and link-local addresses to avoid false positives on scoped names in source code.
IPV6 = (
    r"(?i:(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}))"
)
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
NUMBERS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}|\d{6}-[1-4]\d{6}",
    "phone": (
        r"\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}[ .-]\d{1,4}(?:[ .-]?\d{2,4}){2,4}|\+\d{8,15}"
        r"|\(\d{2,4}\) ?\d{3,4}[ .-]\d{4}|\d{2,3}[.-]\d{3,4}[.-]\d{4}"
    ),
}
FORMATS = {"email": EMAIL, "ipv6_address": IPV6, "iban": IBAN} | NUMBERS
# Honorifics that mark the following capitalized words as a name, and particles that can precede a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
PARTICLES = "bin da de del den der di du ibn la le van von".split()


@dataclass(frozen=True)
class Names:
    """Common names, grouped by script and gender so that names within a group are interchangeable."""

    given: tuple[str, ...] = (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Isabel Jane Jennifer Julia "
        "Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sofia Sophie Susan Ursula",
        "Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James Javier John José Joseph "
        "Juan Klaus Louis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
        "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
    )
    korean_given: tuple[str, ...] = (
        "미영 민서 서연 수빈 영희 지은 하은",
        "도윤 민준 서준 영호 준호 지훈 철수",
    )
    korean_family: str = "강 김 박 윤 이 임 장 정 조 최"

    @property
    def groups(self) -> list[list[str]]:
        return [
            group.split()
            for group in (*self.given, *self.korean_given, self.korean_family)
        ]


def mention_pattern(text: Column, names: Names) -> Column:
    """Build a per-row regex matching the FORMATS, Korean full names, and each part of any other name in `text`.

    A name is up to four capitalized words that follow a title or start with a known given name, so it may capture an
    extra word in a headline. Each name part, except initials and particles, then counts as a mention anywhere in the
    same text, even on its own.
    """
    full_names = array_join(
        regexp_extract_all(text, lit(_full_name_pattern(names))), " "
    )
    name_parts = array_distinct(regexp_extract_all(full_names, lit(_NAME), 0))
    # Sort descending so that a compound name is tried before its prefix.
    name_patterns = transform(
        sort_array(name_parts, asc=False),
        lambda part: concat(lit("|"), part, lit(_WORD_END)),
    )
    static_pattern = (
        rf"{_WORD_START}(?:(?<![._%+-])(?<!{_LOCAL_PART_CHAR}\p{{M}}){EMAIL}|{IPV6}{_NUMBER_END}"
        rf"|(?=[\d+(])(?:{'|'.join(NUMBERS.values())}){_NUMBER_END}"
        rf"|{IBAN}{_WORD_END}|(?=[가-힣]){_any_of(names.korean_family)}{_any_of(*names.korean_given)}"
    )
    return concat_ws("", lit(static_pattern), name_patterns, lit(")"))


def classify_mention(mention: Column, names: Names) -> Column:
    entity_type = when(mention.isin(" ".join(names.given).split()), "given_name")
    for label, pattern in FORMATS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), label)
    return entity_type.when(mention.rlike("^[가-힣]"), "korean_name").otherwise(
        "surname"
    )


def _full_name_pattern(names: Names) -> str:
    """Build a regex whose capture group matches a name, excluding its titles."""
    given = _any_of(*names.given)
    particle = _any_of(*PARTICLES)
    title = rf"{_any_of(*TITLES)}\.? "
    surname = (
        rf"(?:\p{{Lu}}\. ){{0,3}}(?:{particle} ){{0,2}}(?!{title}){_NAME}{_WORD_END}"
    )
    # A cheap lookahead rejects nearly all positions before the long alternations are tried.
    lookahead = rf"(?=\p{{Lu}}\p{{Ll}}++\.? (?:\p{{Lu}}|{particle} ))"
    return rf"{lookahead}{_WORD_START}(?:(?:{title}){{1,3}}+|(?={given} ))((?:(?!{title}){_NAME} ){{0,3}}{surname})"


def _any_of(*groups: str) -> str:
    return f"(?:{'|'.join(' '.join(groups).split())})"
