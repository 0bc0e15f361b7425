"""Replace personal data by keyed pseudonyms of the same format.

Card, phone and social security numbers, IP addresses and dates that pass their format's
check are permuted within that format by a keyed Feistel network: equal values
get equal pseudonyms in every document, different values never meet, and a
holder of the key can turn them back.  Mail addresses and credentials, which
have no such number, become keyed hashes.  All steps are SQL operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table_path

ROUNDS = 10
KEY_SETTING = "spark.tessera.pseudonyms.key"

# Each form begins where no word character stands before it, and its parts are
# bounded, so that a scan stays linear on texts without blanks.
MAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}+"
# A bearer token has no sign before it; it is told from plain words by its length and a digit.
SECRET_NAME = r"(?:(?i:password|passwd|secret|token|api_?key)\s{0,3}+[=:]\s{0,3}+[\"']?+|(?i:bearer) {1,3}+(?=\S{16})(?=\S{0,200}?\d))"
# A credential goes up to its closing quote, or else to the next white space.
SECRET = rf"(?<!\w){SECRET_NAME}(?:(?<=\")(?=[^\s\"])[^\r\n]*?(?<!\\)(?=\")|(?<=')(?=[^\s'])[^\r\n]*?(?<!\\)(?=')|\S{{8,}}+)"
ACCESS_KEY = r"(?<!\w)A(?:KIA|SIA)[A-Z0-9]{16}(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}(?=[Tt]\d{2})|(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]|\.\d))"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?+(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
# A short number may stand beside a card number; neither is ever taken for a part of the other.
CARD_BEGIN, CARD_END = r"(?:(?<![\w-])|(?<=(?<![\w-])\d{1,4}-))", r"(?!\w|-(?!\d{1,4}(?![\w-])))"
GROUPED = r"\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}|\d{4}[ -]\d{4}[ -]\d{5}|\d{4}(?:[ -]\d{3}){3}"
# Four or more groups of four digits, in which _cards looks for the numbers; the last may have three digits more.
FOURS = rf"\d{{4}}(?:[ -]\d{{4}}){{3}}(?:[ -](?!(?:{GROUPED})(?!\d))\d{{4}}(?!\d)){{0,396}}{CARD_END}(?:[ -]\d{{3}}(?![\w-]|\W{{1,2}}\d))?+"
CARD = rf"{CARD_BEGIN}(?:{FOURS}|(?:\d{{13,19}}|{GROUPED}){CARD_END})"
ANY = "|".join([MAIL, SECRET, ACCESS_KEY, ADDRESS, SOCIAL_SECURITY, DATE, CARD, PHONE])
# A slashed date begins with the day, unless only the month can stand first.
MONTH_FIRST = r"^\d{2}/(?:1[3-9]|[2-9]\d)/"
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{2}/(?:0\d|1[0-2])/": "dd/MM/yyyy", MONTH_FIRST: "MM/dd/yyyy", r"^\d{2}\.": "dd.MM.yyyy"}
FIRST_DAY, DAYS, DAY_SIDES = "1900-01-01", 73049, (271, 270)  # up to 2099-12-31; the sides' product is just over DAYS


def feistel(a: Column, b: Column, mod_a: Column, mod_b: Column, tweak: Column, key: str, inverse: bool = False) -> Column:
    """Permute the pair (a, b) of [0, mod_a) x [0, mod_b) under ``key``; returns a struct of a and b.

    The rounds add a keyed hash of one half to the other in turn, which can
    be taken back for any two moduli.
    """

    def step(acc: Column, i: Column) -> Column:
        def noise(half: Column, mod: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i.cast("string"), half.cast("string")), 256)
            return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % mod

        sign = -1 if inverse else 1
        first = F.pmod(acc["a"] + sign * noise(acc["b"], mod_a), mod_a)
        second = F.pmod(acc["b"] + sign * noise(acc["a"], mod_b), mod_b)
        odd = i % 2 == 1
        return F.struct(F.when(odd, first).otherwise(acc["a"]).alias("a"), F.when(odd, acc["b"]).otherwise(second).alias("b"))

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), step)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permuted_digits(digits: Column, tweak: str, key: str, inverse: bool = False) -> Column:
    """Permute a string of 2 to 36 digits among all strings of that length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    # one-element array: the struct is computed once and then read twice
    pair = F.array(feistel(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), _power(left), _power(right), F.concat(F.lit(tweak), F.length(digits).cast("string")), key, inverse))
    return F.transform(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), right, "0")))[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` is 1 if the last digit counts once, 0 if it counts double."""
    n = F.length(digits)

    def add(acc: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = 2 * d - F.when(d > 4, 9).otherwise(0)
        return acc + F.when(i % 2 == doubled, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    chars = F.split(shape, "")

    def put(acc: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        return F.struct(
            F.concat(acc["out"], F.when(is_digit, F.substring(digits, acc["k"], F.lit(1))).otherwise(c)).alias("out"),
            (acc["k"] + is_digit.cast("int")).alias("k"),
        )

    return F.aggregate(chars, F.struct(F.lit("").alias("out"), F.lit(1).alias("k")), put)["out"]


def _card(m: Column, key: str, inverse: bool) -> Column:
    """Permute all digits but the last, which becomes the new check digit; unchanged if the check fails."""
    digits = F.regexp_replace(m, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = F.transform(F.array(permuted_digits(body, "card", key, inverse)), lambda d: F.concat(d, ((10 - _luhn_sum(d, 0) % 10) % 10).cast("string")))[0]
    return F.when(_luhn_sum(digits, 1) % 10 == 0, F.transform(F.array(new), lambda d: _refilled(m, d))[0]).otherwise(m)


def _cards(m: Column, key: str, inverse: bool) -> Column:
    """Permute the card numbers among groups of four digits, and leave the other groups.

    From the left, 16 digits that pass the check are a card number, and so are
    the last 19.  Where another group stands before a number, the check can
    pass by chance one group early; such a number may not turn back.
    """
    valid = lambda part: _luhn_sum(F.regexp_replace(part, "[^0-9]", ""), 1) % 10 == 0

    def take(acc: Column, _: Column) -> Column:
        rest = acc["rest"]
        first = F.substring(rest, 1, 19)
        width = F.when(F.length(rest) < 19, 0).when(valid(first), 19).when(F.length(rest) == 23, F.when(valid(rest), 23).otherwise(0)).otherwise(0)
        step = lambda n: F.struct(
            F.concat(acc["out"], F.when(n > 0, _card(F.substring(rest, F.lit(1), n), key, inverse)).otherwise(""), F.substring(rest, n + 1, F.when(n > 0, 1).otherwise(5))).alias("out"),
            F.substring(rest, F.when(n > 0, n + 2).otherwise(6), F.length(rest)).alias("rest"),
        )
        return F.transform(F.array(width), step)[0]

    steps = F.sequence(F.lit(1), F.ceil(F.length(m) / 5).cast("int"))
    return F.aggregate(steps, F.struct(F.lit("").alias("out"), m.alias("rest")), take)["out"]


def _n_values(m: Column) -> Column:
    """How many values a match stands for: one, or as many cards as its groups of four digits can hold."""
    return F.when(m.rlike(f"^(?:{FOURS})$"), F.floor((F.length(m) + 1) / 20).cast("int")).otherwise(1)


def _phone(m: Column, key: str, inverse: bool) -> Column:
    """Permute a phone number's digits; a leading country digit stays."""
    digits = F.regexp_replace(m, "[^0-9]", "")
    kept = F.when(m.startswith("+"), 1).otherwise(0)
    new = F.concat(F.substring(digits, F.lit(1), kept), permuted_digits(F.substring(digits, kept + 1, F.length(digits) - kept), "phone", key, inverse))
    return F.transform(F.array(new), lambda d: _refilled(m, d))[0]


def _social_security(m: Column, key: str, inverse: bool) -> Column:
    """Permute a social security number among all valid ones: permute again until no part is one that is never issued."""
    digits = F.regexp_replace(m, "-", "")

    def walk(acc: Column, i: Column) -> Column:
        valid = ~acc.rlike("^(?:000|666|9)|^.{3}00|0000$")
        return F.when((i > 1) & valid, acc).otherwise(permuted_digits(acc, "social", key, inverse))

    new = F.aggregate(F.sequence(F.lit(1), F.lit(40)), digits, walk)
    return F.transform(F.array(new), lambda d: _refilled(m, d))[0]


def _address(m: Column, key: str, inverse: bool) -> Column:
    """Permute an IPv4 address among all addresses; unchanged if a part is over 255."""
    p = F.transform(F.split(m, r"\."), lambda x: x.cast("long"))
    side = F.lit(65536)
    pair = F.array(feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], side, side, F.lit("address"), key, inverse))
    new = F.transform(pair, lambda q: F.concat_ws(".", F.floor(q["a"] / 256), q["a"] % 256, F.floor(q["b"] / 256), q["b"] % 256))[0]
    return F.when(F.array_max(p) < 256, new).otherwise(m)


def _date(m: Column, key: str, inverse: bool) -> Column:
    """Permute a date among the days of 1900 to 2099; unchanged if there is no such day.

    Month-first dates are permuted among those that can't be read day first,
    so that a pseudonym is read as the date was.
    """
    out = m
    for begin, form in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        one, two = DAY_SIDES

        def walk(acc: Column, i: Column) -> Column:  # permute again while the number is no day of the range
            fits = acc < DAYS
            if form == DATE_FORMATS[MONTH_FIRST]:
                fits &= F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), acc.cast("int"))) > 12
            pair = F.array(feistel(F.floor(acc / two), acc % two, F.lit(one), F.lit(two), F.lit("date"), key, inverse))
            return F.when((i > 1) & fits, acc).otherwise(F.transform(pair, lambda q: q["a"] * two + q["b"])[0])

        new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), day, walk)
        text = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), form)
        out = F.when(m.rlike(begin), F.when(day.between(0, DAYS - 1), text).otherwise(m)).otherwise(out)
    return out


def _hashed(m: Column, kind: str, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), m), 256)


def _secret(m: Column, key: str) -> Column:
    """Keep the name of a credential and replace its value by a hash, repeated or cut to the same length."""
    name = F.regexp_extract(m, f"^{SECRET_NAME}", 0)
    value = F.substring(m, F.length(name) + 1, F.length(m))
    return F.concat(name, F.rpad(F.lit(""), F.length(value), _hashed(value, "secret", key)))


def pseudonym(m: Column, key: str, inverse: bool = False) -> Column:
    """Pseudonym of one found value.  ``inverse`` turns numbers and dates back; hashes stay."""
    mail = F.concat(F.substring(_hashed(F.lower(m), "mail", key), 1, 12), F.lit("@pseudonym.invalid"))
    access_key = F.concat(F.substring(m, 1, 4), F.upper(F.substring(_hashed(m, "access", key), 1, 16)))
    whole = lambda form: m.rlike(f"^(?:{form})$")
    return (
        F.when(m.rlike(f"^{SECRET_NAME}"), m if inverse else _secret(m, key))
        .when(m.contains("@"), m if inverse else mail)
        .when(whole(ACCESS_KEY), m if inverse else access_key)
        .when(whole(ADDRESS), _address(m, key, inverse))
        .when(whole(SOCIAL_SECURITY), _social_security(m, key, inverse))
        .when(whole(DATE), _date(m, key, inverse))
        .when(whole(PHONE), _phone(m, key, inverse))
        .when(whole(FOURS), _cards(m, key, inverse))
        .otherwise(_card(m, key, inverse))
    )


def pseudonymize(df: DataFrame, key: str, text_col: str = "text", inverse: bool = False) -> DataFrame:
    """Replace personal data in ``text_col`` and add ``n_replaced`` (long), the number of values found.

    A null text stays null with 0 found.  All rows and other columns stay, but
    for an earlier ``n_replaced``.  Texts with neither digit, ``@`` nor ``=``
    and ``:`` are passed on unread.
    """
    held = "_found"
    while held in df.columns:
        held += "_"
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    marked = df.withColumn(held, found)
    has = F.size(held) > 0
    new = F.concat(F.transform(held, lambda m: pseudonym(m, key, inverse)), F.array(F.lit("")))
    gaps = F.split(text, ANY, -1)
    out = marked.withColumn(text_col, F.when(has, F.array_join(F.zip_with(gaps, new, lambda gap, value: F.concat(gap, value)), "")).otherwise(text))
    return out.withColumn("n_replaced", F.when(has, F.aggregate(held, F.lit(0), lambda n, m: n + _n_values(m))).otherwise(0).cast("long")).drop(held)


def session_key(spark: SparkSession) -> str:
    """The key that the session names in :data:`KEY_SETTING`; without it pseudonyms are only for trial runs."""
    return spark.conf.get(KEY_SETTING, "trial")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace the personal data in every document by pseudonyms."""
    return pseudonymize(spark.read.parquet(table_path(root, "documents")), session_key(spark))
