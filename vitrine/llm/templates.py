"""Convert text to a template in which numbers, names and units are typed placeholders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
SLOTS = (NUMBER, NAME, UNIT)

# English number words.
_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = (
    "zero",
    *_ONES,
    *"ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split(),
    *_TENS,
    *(
        f"{tens}{separator}{ones}"
        for tens in _TENS
        for ones in _ONES
        for separator in "- "
    ),
    *"hundred thousand million billion dozen".split(),
)

# Units of length, mass, volume, time, money and proportion.
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year dollar cent euro rupee degree
""".split()
UNIT_WORDS = (
    *(unit + suffix for unit in _REGULAR_UNITS for suffix in ("", "s")),
    *"inch inches foot feet mm cm km ft yd mg kg oz lb lbs ml mph kph usd eur yen percent $ € £ ¥ % °".split(),
)
# Treated as units only when they directly follow a number.
SHORT_UNITS = ("m", "g", "l", "s", "sec", "min", "h", "hr", "hrs")

# Words that often start sentences and questions, and are not treated as names when capitalised.
COMMON_WORDS = """
    a after all also an and answer are as at because before but by calculate can compute did do does during
    each every find for from given has have he her his how if in is it its last let next no now of on once
    question she since so solve some suppose that the their then there these they this those to today was
    we were what when where which while who why will with yesterday you
""".split()

# Kana and Han characters, which are written without spaces and count as one token each.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_WORD = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++"
_NUMERAL = r"\d++(?:[.,/:]\d++){0,8}(?:st|nd|rd|th)?|\p{N}++"
_COMPOUND_NUMBER = (
    rf"(?=\w{{3,5}}(?i:ty)[- ])(?i:(?:{'|'.join(_TENS)})[- ](?:{'|'.join(_ONES)}))\b"
)
_NAME_PART = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(COMMON_WORDS)})\b)[\p{{L}}\p{{M}}]++"
)
# Fast path: most tokens are plain words, so this is tried first, along with any leading separators.
_PLAIN_WORD = r"[a-zß-öø-ÿ]++(?=[ ,.\n])(?<!ty)"
_TOKEN = (
    rf"[ ,.\n]{{0,3}}+({_PLAIN_WORD}|{_COMPOUND_NUMBER}|{_NAME_PART}(?: {_NAME_PART}){{0,3}}"
    rf"|{_WORD}|{_NUMERAL}|[{_CJK_RANGES}$€£¥%°])"
)


def _sql_in_list(*words: str) -> str:
    return f"IN ({', '.join(map(repr, words))})"


_CANONICAL_TOKEN_SQL = rf"""
    CASE WHEN token {_sql_in_list(*NUMBER_WORDS, *UNIT_WORDS, *SHORT_UNITS)} THEN
        CASE WHEN token {_sql_in_list(*NUMBER_WORDS)} THEN '{NUMBER}'
        WHEN token NOT {_sql_in_list(*SHORT_UNITS)} THEN '{UNIT}'
        WHEN get(tokens, at - 1) RLIKE '^[0-9]' OR get(tokens, at - 1) {_sql_in_list(*NUMBER_WORDS)} THEN '{UNIT}'
        ELSE token END
    WHEN token < ':' AND token >= '0' THEN '{NUMBER}'
    WHEN written[at] <> token AND written[at] RLIKE r'^\p{{Lu}}\p{{Ll}}' AND token NOT {_sql_in_list(*COMMON_WORDS)}
        THEN '{NAME}'
    ELSE token END
"""


def tokenize_with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with lowercase `tokens` and a `template` that has a typed placeholder for each value.

    A name is up to four consecutive capitalised words, so `Ann` and `Mary Jane Smith` map to the same placeholder.
    """
    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_TOKEN), 1))
        .withColumn("tokens", F.expr("transform(written, token -> lower(token))"))
        .withColumn(
            "template",
            F.expr(f"transform(tokens, (token, at) -> {_CANONICAL_TOKEN_SQL})"),
        )
        .drop("text", "written")
    )
