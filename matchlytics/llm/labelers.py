"""PII type definitions: candidate patterns and the three labeling functions that vote on them.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). The regex labeler validates a candidate's
format, the gazetteer labeler looks it up in word lists, and the context labeler checks the
preceding words. These are weak labelers, so none needs to be highly accurate on its own.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.llm.expressions import let

LABELERS = ("regex", "gazetteer", "context")

# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel
    David Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer John Jose José
    Juan Julia Klaus Laura Linda Lucia Luis Manuel Maria Marie Mary María Michael Michel Miguel
    Nicolas Patricia Paul Peter Petra Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang"""
_FAMILY_NAMES = """Becker Bernard Davis Doe Dubois Dupont Durand Fernandez Fernández Fischer Garcia
    García Gonzalez González Johnson Jones Lopez López Martin Martinez Martínez Meyer Miller Moreau
    Müller Perez Pérez Rodriguez Rodríguez Sanchez Schmidt Schneider Smith Sánchez Taylor Wagner
    Weber Williams Wilson"""
# Capitalised words that indicate the name of a place, an organisation or a document.
_NON_PERSON_WORDS = """Airport Avenue Bank City College Company Foundation Hospital Inc Institute
    License Ltd Museum Road Saint San Santa School Street The University Version"""
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way"
_MAIL_DOMAINS = "com de edu es fr gov io net org uk"
# Context words indicating that the following number or name is not PII.
_NON_PII_CUES = (
    "build chapter invoice isbn model order release section serial sku under version"
)

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, pos: Column) -> Column:
        weighted = digit.cast("int") * (1 + pos % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10
        return F.when(F.length(digits).between(14, 19), checksum == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. Each contains a substring
    from ``needs``, a prefilter that lets most texts skip the regex search. The regex labeler votes
    1 for ``well_formed`` candidates. For a ``base`` type, exactly those are reported and it votes
    -1 on the rest; for other types it votes -1 on ``malformed`` matches. The gazetteer votes using
    ``listed`` and ``blacklisted``, and the context labeler looks for a preceding word in ``cues``.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    needs: tuple[str, ...] = ("",)
    base: bool = False
    malformed: str | None = None
    listed: str | None = None
    blacklisted: str | None = None

    def votes(self, value: Column, context: Column) -> Column:
        """Return an array of labeler votes for a candidate, given its preceding ``context``."""

        def matches(pattern: str | None) -> Column:
            return value.rlike(pattern) if pattern else F.lit(False)

        def follows_cue(cues: str) -> Column:
            return context.rlike(
                rf"(?iu){_build_keyword_pattern(cues)}(?:[ :]++\p{{L}}++){{0,2}}[ :#=,]*+\z"
            )

        return F.array(
            F.when(matches(self.malformed), -1)
            .when(self.well_formed(value), 1)
            .otherwise(-1 if self.base else 0),
            F.when(matches(self.blacklisted), -1)
            .when(matches(self.listed), 1)
            .otherwise(0),
            F.when(follows_cue(_NON_PII_CUES), -1)
            .when(follows_cue(self.cues), 1)
            .otherwise(0),
        )


_DIGITS = tuple("0123456789")
_MAIL_CUES = "contact correo courriel email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        _MAIL_CUES,
        needs=("@",),
        base=True,
        listed=rf"{_build_keyword_pattern(_MAIL_DOMAINS)}\z",
        blacklisted=rf"\A{_build_keyword_pattern('admin info no-reply noreply postmaster support')}@",
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _make_regex_matcher(
            r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
        ),
        "address client host ip",
        needs=_DIGITS,
        base=True,
        blacklisted=r"\A(?:0|10|127|192\.168|255)\.",
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        "amex card carte kreditkarte mastercard tarjeta visa",
        needs=_DIGITS,
        base=True,
        listed=r"\A(?:3[47]|4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){12}",
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _PHONE_CUES,
        needs=("+",),
        base=True,
        listed=r"\A\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    ),
    PiiType(
        "local_phone",
        r"(?:\([0-9]{2,4}\) ?|(?<![0-9.+-])[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _make_regex_matcher(r"\A(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-"),
        _PHONE_CUES,
        needs=_DIGITS,
        blacklisted=r"\A\(?8(?:00|66|77|88)",
    ),
    PiiType(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _make_regex_matcher(r"\A[0-8]"),
        "id insurance passport security ssn tax",
        needs=_DIGITS,
        malformed=r"\A(?:000|666)|-00-|-0000",
    ),
    PiiType(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _make_regex_matcher(r"[\[(]dot[\])]"),
        _MAIL_CUES,
        needs=("at]", "at)"),
        listed=rf"{_build_keyword_pattern(_MAIL_DOMAINS)}\z",
    ),
    PiiType(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        lambda value: F.lit(False),
        "address adresse deliver dirección live lives ship",
        needs=_DIGITS,
        listed=_build_keyword_pattern(_STREET_TYPES),
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?:\. (?<=\b{_TITLE})| ){_CAPITALISED}"
        rf"(?: {_CAPITALISED}){{0,2}}+",
        _make_regex_matcher(rf"\A{_TITLE}"),
        "appelle author dear heiße llamo name patient regards signed sincerely",
        malformed=r"(?<!\S)(\S++) \1(?!\S)",
        listed=rf"{_build_keyword_pattern(_GIVEN_NAMES)} | {_build_keyword_pattern(_FAMILY_NAMES)}",
        blacklisted=_build_keyword_pattern(_NON_PERSON_WORDS),
    ),
)
