"""Detectors for candidate PII spans, and the noisy labelers that vote on each candidate.

Patterns use lookbehinds and possessive quantifiers so that a very long run of letters or digits is
matched in linear time and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    floor,
    forall,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from wicketlake.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "address", "name")
LABELERS = ("rule", "form", "gazetteer", "context")
FEATURES = ("length", "glued")
CONTEXT_LENGTH = 32

# Gazetteers.
_MAIL_DOMAINS = "com org net edu gov info io de fr es it uk nl ca au in"
_PRIVATE_NETWORKS = r"10\. 192\.168\. 172\.(?:1[6-9]|2[0-9]|3[01])\."
_CARD_ISSUERS = "4 5[1-5] 2[2-7] 34 35 36 37 6011 62 65"
_CALLING_CODES = "1 7 20 27 31 33 34 39 41 44 49 52 55 61 64 81 82 86 91 92 94"
_AREA_CODES = "202 206 212 213 305 310 312 404 415 416 512 604 617 646 702 713 718 917"
_STREET_TYPES = (
    "street st avenue ave road rd lane drive boulevard court place square terrace way"
)
_GIVEN_NAMES = """
    ahmed aisha alice ana andrea anna antonio barbara carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima francisco george hans helen isabel james jane javier jean
    jennifer john jose juan julia karl klaus laura linda lucia luis manuel maria marie mary michael
    mohammed nicolas olivia patricia paul pedro peter pierre priya rahul richard robert sarah sofia
    sophie stefan susan thomas ursula wei william yuki
"""

# Context cues: titles that precede a name, and words that precede a non-PII number or label.
_TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Señor Señora"
_NON_PII_CUES = (
    "version build release order invoice isbn serial sku part tracking chapter model"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(split(span, r"\."), lambda part: part.rlike(f"^{octet}$"))


def _passes_luhn(span: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = regexp_extract_all(reverse(span), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        F.length(_extract_digits(span)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class Detector:
    kind: str
    pattern: str
    """Regex whose leftmost, non-overlapping matches are the candidates."""
    cues: str
    """Keywords that trigger a positive context vote when found shortly before a candidate."""
    needs: str | None = None
    """A cheaper prefilter regex that must match within every candidate."""
    rule: Callable[[Column], Column] | None = None
    """Strict validator that votes for or against. Passing spans are reported at any model score."""
    form: str | None = None
    """Regex for the standard format. The labeler votes for full matches and against the rest."""
    gazetteer: str | None = None
    """Regex that triggers a positive gazetteer vote when found in the lowercased candidate."""


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email mail contact write courriel correo",
        needs="@",
        rule=lambda span: lit(True),
        form=r"[A-Za-z0-9][^@]*+@.*\.[A-Za-z]{2,24}",
        gazetteer=rf"\.{_regex_alternation(_MAIL_DOMAINS)}$",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip host server client address login",
        needs="[0-9]",
        rule=_has_valid_octets,
        form=r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}",
        gazetteer=f"^{_regex_alternation(_PRIVATE_NETWORKS)}",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card visa mastercard amex credit debit karte carte tarjeta",
        needs="[0-9]",
        rule=_passes_luhn,
        form=r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        gazetteer=f"^(?=.{{14,23}}$){_regex_alternation(_CARD_ISSUERS)}",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        needs="[0-9]",
        rule=lambda span: F.length(_extract_digits(span)).between(10, 15),
        form=r"\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}",
        gazetteer=rf"^\+{_regex_alternation(_CALLING_CODES)}[ (-]",
    ),
    Detector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        cues="email mail contact write courriel correo",
        needs=r"[\[(]at[\])]",
        form=r".*[ .\])][A-Za-z]{2,24}",
        gazetteer=rf"\b{_regex_alternation(_MAIL_DOMAINS)}$",
    ),
    Detector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        needs="[0-9]",
        form=r"\(?(?:[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[ .-][0-9]{4}|0[1-9].*)",
        gazetteer=rf"^\(?{_regex_alternation(_AREA_CODES)}\b",
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn social security taxpayer",
        needs="[0-9]",
        form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    Detector(
        "address",
        r"(?<![0-9.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address lives live resides deliver adresse dirección",
        needs="[0-9]",
        gazetteer=rf" {_regex_alternation(_STREET_TYPES)}$",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(_TITLES)} )\p{{Lu}}\p{{Ll}}++"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        cues=f"{_TITLES.lower()} name named signed regards nom nombre",
        gazetteer=rf"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a text as an array of structs.

    Each has ``start`` and ``end`` in code points, its ``detector`` index, ``votes`` with one entry
    per labeler (1 for, -1 against, 0 to abstain), and integer-encoded span features in ``traits``.
    """

    def run_detectors(prefilter: str | None) -> Column:
        indices = (
            i for i, detector in enumerate(DETECTORS) if detector.needs == prefilter
        )
        candidates = concat(
            *(_find_detector_candidates(index, text) for index in indices)
        )
        return (
            when(text.rlike(prefilter), candidates).otherwise(array())
            if prefilter
            else candidates
        )

    return concat(
        *map(run_detectors, dict.fromkeys(detector.needs for detector in DETECTORS))
    )


def _find_detector_candidates(detector_index: int, text: Column) -> Column:
    """Find one detector's candidates, deriving offsets from cumulative match and gap lengths."""
    detector = DETECTORS[detector_index]

    def build_candidate(
        span: Column, end: Column, before: Column, after: Column
    ) -> Column:
        return struct(
            (end - F.length(span)).alias("start"),
            end.alias("end"),
            lit(detector_index).alias("detector"),
            _labeler_votes(detector, span, before).alias("votes"),
            _span_features(span, before, after).alias("traits"),
        )

    def locate_spans(spans: Column, gaps: Column) -> Column:
        lengths = transform(spans, lambda span, i: F.length(gaps[i]) + F.length(span))
        return let(
            prefix_scan(lengths, lambda offset, length: offset + length),
            lambda ends: transform(
                spans,
                lambda span, i: build_candidate(
                    span, ends[i + 1], gaps[i], gaps[i + 1]
                ),
            ),
        )

    def locate_if_matched(spans: Column) -> Column:
        candidates = let(
            split(text, detector.pattern), lambda gaps: locate_spans(spans, gaps)
        )
        return when(size(spans) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_matched)


def _labeler_votes(detector: Detector, span: Column, before: Column) -> Column:
    def to_vote(condition: Column) -> Column:
        return when(condition, 1).otherwise(-1)

    def is_preceded_by(words: str) -> Column:
        context = lower(right(before, lit(CONTEXT_LENGTH)))
        return context.rlike(rf"(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})")

    abstain = lit(0)
    return array(
        to_vote(detector.rule(span)) if detector.rule else abstain,
        to_vote(span.rlike(f"^(?:{detector.form})$")) if detector.form else abstain,
        (
            lower(span).rlike(detector.gazetteer).cast("int")
            if detector.gazetteer
            else abstain
        ),
        is_preceded_by(detector.cues).cast("int")
        - is_preceded_by(_NON_PII_CUES).cast("int"),
    )


def _span_features(span: Column, before: Column, after: Column) -> Column:
    """Return features unused by the labelers: a length bucket and an adjacent-alphanumeric flag."""
    adjacent_chars = concat(right(before, lit(1)), left(after, lit(1)))
    length_bucket = least(floor(F.length(span) / 10), lit(2))
    return array(
        length_bucket.cast("int"), adjacent_chars.rlike(r"[\p{L}\p{N}]").cast("int")
    )
