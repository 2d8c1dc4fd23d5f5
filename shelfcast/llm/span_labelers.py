"""Candidate PII span detection and the heuristic labeling functions that vote on each span.

A labeling function votes 1 (PII), -1 (not PII) or 0 (abstain). The functions may be noisy; their
accuracies are estimated from their agreement with each other.
"""

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W_]+")

# Common given names in several languages.
_GIVEN_NAMES = """
    adam ahmed alice amanda ana andrea andreas andrew anna anne antonio barbara brian carlos carmen
    catherine charles chen christopher claire daniel david elena elizabeth emily emma eric fatima
    francisco george hans helen isabel ivan jacques james jane javier jean jennifer jessica john
    jose joseph juan julia karen karl kevin klaus laura linda lisa lucia luis manuel maria marie
    martin mary matthew michael michel miguel mohammed monika nancy nicolas olga olivia pablo
    patricia paul pedro peter philippe pierre priya rahul richard robert sabine sarah sophie stefan
    steven susan thomas ursula wei william wolfgang yuki
"""
# Words indicating that a capitalised phrase is not a person's name.
_NAME_STOPWORDS = """
    a an and apache at avenue bank by city college company contact corporation dear for from general
    hello in inc institute is it license ltd new of on press public river road school station street
    the this to united university version with
"""
# Context words indicating that a number or code is a non-personal identifier.
_NON_PII_CUES = """
    article build checksum commit digest hash invoice isbn md5 model order part release revision
    section serial sha sha1 sha256 sku ticket tracking version
"""


def passes_luhn(span: str) -> bool:
    """Return whether the span has 16 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(span)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[1::2]]
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_ip_address(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_length(span: str) -> bool:
    return 8 <= len(_extract_digits(span)) <= 15


def _passes_iban_check(span: str) -> bool:
    iban = span.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class PiiType:
    """Detection and labeling rules for one type of PII.

    ``pattern`` extracts candidate spans from texts that match ``trigger``. Spans of a ``certain``
    type are reported if and only if they pass ``check``. ``usual_form`` is a stricter pattern.
    ``known`` and ``harmless`` are gazetteers of words within the span, ``known_starts`` lists span
    prefixes, and ``cues`` lists context words.
    """

    name: str
    trigger: str
    pattern: str
    certain: bool = False
    overlapping: bool = False
    check: Callable[[str], bool] | None = None
    usual_form: str = "(?!)"
    known: str = ""
    known_starts: str = ""
    harmless: str = ""
    cues: str = ""


_MAIL_DOMAINS = "com de edu es fr gmail gov hotmail io net org outlook uk yahoo"
_MAIL_CUES = "address contact correo courriel email mail reach write"
_PERSON_CUES = (
    "born dear dr frau herr madame monsieur mr mrs ms name patient prof señor wrote"
)
_PHONE_CUES = (
    "call cell fax mobile phone ring tel telefon telephone teléfono téléphone whatsapp"
)

# Spans are emitted in this order. (*SKIP) is only an optimisation: it avoids retrying a failed run.
PII_TYPES = (
    PiiType(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        certain=True,
        usual_form=r"[^.@][^@]{0,63}@.+\.[A-Za-z]{2,24}",
        known=_MAIL_DOMAINS,
        harmless="jpg noreply png",
        cues=_MAIL_CUES,
    ),
    PiiType(
        "ip",
        "[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        certain=True,
        check=_is_ip_address,
        usual_form=r"[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}",
        cues="address client host ip login server",
    ),
    PiiType(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=True,
        check=passes_luhn,
        usual_form=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        known_starts="35 4 51 52 53 54 55 6011 62 65",
        cues="card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=True,
        check=_is_phone_length,
        usual_form=r"\+[0-9]{1,3}( \([0-9]{1,4}\))?([ .-][0-9]{1,8}){1,5}",
        known_starts="+1 +33 +34 +39 +44 +49 +52 +55 +61 +7 +81 +86 +91",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "masked_email",
        r"(?i)[\[(]at[\])]| dot ",
        r"(?i)\b[\w.+-]{1,64}(?: ?[\[(]at[\])] ?| at )"
        r"[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}){1,4}",
        usual_form=r"(?i).+[\[(]at[\])].+",
        known=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    PiiType(
        "local_phone",
        "[0-9]",
        r"(?<![\w.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![.-]?\w)",
        usual_form=r"\([0-9]+\).+|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        usual_form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cues="id security social ssn taxpayer",
    ),
    PiiType(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_passes_iban_check,
        known_starts="AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE",
        cues="account bank compte cuenta iban konto transfer",
    ),
    PiiType(
        "secret",
        "[0-9]|AKIA",
        r"(?a)(?<![\w-])(?=[\w-]*[0-9]|AKIA)(?=[\w-]*[A-Za-z])[\w-]{16,}",
        usual_form=r"AKIA[A-Z0-9]{16}|gh[pousr]_\w{36}|[sp]k[_-][\w-]{20,}|xox[abp]-[\w-]+",
        known_starts="AIza AKIA ASIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-",
        cues="apikey auth bearer credential key passwd password pwd secret token",
    ),
    PiiType(
        "address",
        "[0-9]",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}+){2,4}\b",
        usual_form=r".+ (Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street)",
        known="ave avenida avenue blvd boulevard calle court drive lane place rd road rue street",
        cues="address apartment apt deliver lives living resides ship suite",
    ),
    PiiType(
        "person",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b",
        overlapping=True,
        known=_GIVEN_NAMES,
        harmless=_NAME_STOPWORDS,
        cues=_PERSON_CUES,
    ),
)


class CandidateSpan(NamedTuple):
    """A span with code point offsets (end exclusive), and its lowercased words and context."""

    kind: PiiType
    start: int
    end: int
    span: str
    words: list[str]
    before: list[str]
    after: list[str]

    @property
    def votes(self) -> list[int]:
        """One vote from each function in ``LABELING_FUNCTIONS``."""
        return [label_fn(self) for label_fn in LABELING_FUNCTIONS]


def find_candidate_spans(texts: pa.Array) -> Iterator[tuple[int, CandidateSpan]]:
    """Yield (text index, candidate span) pairs, ordered by text, PII type and start offset."""
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in {pii_type.trigger for pii_type in PII_TYPES}
    }
    for text_index in np.flatnonzero(
        np.any(list(trigger_masks.values()), axis=0)
    ).tolist():
        text = texts[text_index].as_py()
        for pii_type in PII_TYPES:
            if trigger_masks[pii_type.trigger][text_index]:
                for match in _compile_cached(pii_type.pattern).finditer(
                    text, overlapped=pii_type.overlapping
                ):
                    yield text_index, _build_candidate(pii_type, text, *match.span())


def _build_candidate(
    pii_type: PiiType, text: str, start: int, end: int
) -> CandidateSpan:
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    span = text[start:end]
    context = (before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS])
    return CandidateSpan(
        pii_type, start, end, span, _WORD.findall(span.lower()), *context
    )


def _label_by_format(candidate: CandidateSpan) -> int:
    """Vote -1 for a placeholder of one repeated character, 1 for the usual format, else 0."""
    if len(set("".join(candidate.words))) == 1:
        return -1
    return int(
        bool(_compile_cached(candidate.kind.usual_form).fullmatch(candidate.span))
    )


def _label_by_validator(candidate: CandidateSpan) -> int:
    validator = candidate.kind.check
    return 0 if validator is None else 2 * validator(candidate.span) - 1


def _label_by_gazetteer(candidate: CandidateSpan) -> int:
    pii_type = candidate.kind
    if _matches_gazetteer(candidate.words, pii_type.harmless):
        return -1
    has_known_prefix = candidate.span.startswith(
        tuple(_parse_gazetteer(pii_type.known_starts))
    )
    return int(has_known_prefix or _matches_gazetteer(candidate.words, pii_type.known))


def _label_by_left_context(candidate: CandidateSpan) -> int:
    return _matches_gazetteer(
        candidate.before, candidate.kind.cues
    ) - _matches_gazetteer(candidate.before, _NON_PII_CUES)


def _label_by_right_context(candidate: CandidateSpan) -> int:
    pii_type = candidate.kind
    return _matches_gazetteer(candidate.after, pii_type.cues) - _matches_gazetteer(
        candidate.after[:1], _NON_PII_CUES
    )


LABELING_FUNCTIONS = (
    _label_by_format,
    _label_by_validator,
    _label_by_gazetteer,
    _label_by_left_context,
    _label_by_right_context,
)

_compile_cached = functools.cache(regex.compile)


@functools.cache
def _parse_gazetteer(gazetteer: str) -> frozenset[str]:
    return frozenset(gazetteer.split())


def _matches_gazetteer(words: list[str], gazetteer: str) -> bool:
    return not _parse_gazetteer(gazetteer).isdisjoint(words)


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)
