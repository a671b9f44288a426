"""PII types: the pattern that finds candidate spans of each type, and the signals used by the labeling functions.

Patterns use Java regex syntax. Possessive quantifiers and look-behinds keep matching time linear and stack depth
constant, even on a megabyte of digits, without changing what the patterns match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Barbara|Carlos|Carmen|Daniel|David|Elizabeth|Emily|Emma|Fatima|Hans|James|Jane|Jean|"
    "Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|Marie|Mary|María|Michael|Mohammed|Olga|Patricia|"
    "Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|William"
)
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|io|de|es|fr|in|uk"
CALLING_CODES = "1|7|33|34|39|44|49|52|55|61|81|86|91"
CARD_ISSUER_PREFIXES = "34|37|4|5[1-5]|6011|65"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE"
ACCESS_KEY_PREFIXES = "AIza|AKIA|ASIA|gho_|ghp_|sk_live_|xoxb-|xoxp-"
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Road|Rd|Street|St"

# Context words that precede a span.
HONORIFICS = "Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
NAME_PREFIXES = f"Attn|Contact|Dear|{HONORIFICS}"
PHONE_CUES = "call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
SECRET_CUES = "key|passwd|password|pwd|secret|token"
NEGATIVE_CUES = "build|chapter|doi|invoice|isbn|order|part|release|section|serial|sku|version|(?:a|one|the) (?:key|secret|token)"

# Words that are capitalised in headings and greetings but are not part of a name.
COMMON_WORDS = "All|And|Customer|For|Form|Here|Me|Now|Our|Please|Sales|Support|Team|The|This|Today|Us|We|You|Your"
# Matches the rest of a surname after its initial capital, e.g. in Smith, O'Neill, McKay or Lloyd-Jones.
SURNAME_PATTERN = rf"(?:(?:['’]|a?c)\p{{Lu}})?+\p{{Ll}}{{1,20}}+(?:-\p{{Lu}}\p{{Ll}}{{1,20}}+)?+(?<!{NAME_PREFIXES}|{COMMON_WORDS})"

# Placeholder and masked values.
PLACEHOLDER_PATTERN = r"(?i)changeme|redacted|x{5}|\*{4}|^<.*>$|^[0\W]+$"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII.

    `pattern` finds candidate spans, and runs only on texts that pass the prefilter named by `clue`. `check` validates
    a candidate and returns true, false or null (abstain). `gazetteer` matches known values, and `cues` are context
    words that precede a value. If `needs_cue` is set, a missing cue counts against a candidate, unless its value is in
    the gazetteer and does not fail validation. If `base` is set, spans that pass validation are always accepted.
    """

    name: str
    pattern: str
    clue: str | None
    check: Callable[[Column], Column]
    cues: str
    gazetteer: str | None = None
    needs_cue: bool = False
    base: bool = False


def build_prefilters(text: Column) -> Column:
    """Build a struct of cheap prefilters that let most texts skip most patterns."""
    prefix_matches = F.array(
        *(text.contains(prefix) for prefix in ACCESS_KEY_PREFIXES.split("|"))
    )
    return F.struct(
        text.contains("@").alias("at_sign"),
        text.rlike("[0-9]").alias("digit"),
        (text.contains("=") | text.contains(":")).alias("assignment"),
        F.array_contains(prefix_matches, True).alias("key_prefix"),
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(f"^(?:{pattern})$")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    rearranged = F.regexp_replace(
        F.replace(value, F.lit(" "), F.lit("")), "^(....)(.*)$", "$2$1"
    )
    numbers = F.transform(
        F.split(rearranged, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _is_not_repeated_word(value: Column) -> Column:
    """Return false if the first word is doubled, otherwise null, since format alone cannot confirm a name."""
    return F.when(value.rlike(r"^(\S+) \1\b"), False)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="at_sign",
        check=lambda value: F.lit(True),
        cues="contact|correo|courriel|email|mail|write",
        gazetteer=rf"\.(?i:{TOP_LEVEL_DOMAINS})$",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="digit",
        check=_matches(
            r"(?:(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)(?:\.|$)){4}"
        ),
        cues="address|client|host|ip|login|server",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        clue="digit",
        check=_is_card_number,
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        gazetteer=rf"^(?={CARD_ISSUER_PREFIXES})(?:[0-9][\x20-]?){{15,16}}$",
        needs_cue=True,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="digit",
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        cues=PHONE_CUES,
        gazetteer=rf"^\+(?:{CALLING_CODES}).{{8,18}}$",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        clue="digit",
        check=_matches(r"\(?[2-9][0-9]{2}\W+[2-9].*"),
        cues=PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        clue="digit",
        check=_matches(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
        cues="security|ssn|taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",
        clue="digit",
        check=_is_iban,
        cues="account|compte|cuenta|iban|konto",
        gazetteer=f"^(?:{IBAN_COUNTRIES})",
    ),
    PiiKind(
        "address",
        rf"[0-9]{{1,5}}(?:\x20\p{{Lu}}\p{{Ll}}{{1,20}}+){{1,3}}\x20(?:{STREET_TYPES})\b",
        clue="digit",
        check=_matches("[1-9].*"),
        cues="address|lives|resides|ship",
    ),
    PiiKind(
        "secret",
        rf"""(?<=[=:\x20"'])(?<=(?i:{SECRET_CUES})["']?\x20?[=:]\x20?["']?)[^\s"',;]{{6,}}+""",
        clue="assignment",
        check=_matches(r"[^0-9]*+[0-9].*"),
        cues=SECRET_CUES,
    ),
    PiiKind(
        "access_key",
        rf"(?:{ACCESS_KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        clue="key_prefix",
        check=_matches(r"AKIA[A-Z2-7]{16}|[^0-9]*+[0-9].*"),
        cues=SECRET_CUES,
    ),
    PiiKind(
        "person",
        # Two or three consecutive names, or a single name after an honorific.
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:\p{{Ll}}{{1,20}}+(?=\x20\p{{Lu}})(?<!{NAME_PREFIXES}|{COMMON_WORDS})"
        rf"(?:\x20\p{{Lu}}{SURNAME_PATTERN}){{1,2}}|(?<=(?<!\p{{L}})(?:{HONORIFICS})\.?\x20.){SURNAME_PATTERN})",
        clue=None,
        check=_is_not_repeated_word,
        cues=f"{NAME_PREFIXES}|name|signed",
        gazetteer=rf"(?:^|\x20)(?:{GIVEN_NAMES})\x20",
        needs_cue=True,
    ),
)
