"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are replaced by others of the same format: a keyed
Feistel network permutes all values of the format, so equal values get equal
pseudonyms in every document and different values stay different.  Card numbers
and bank account numbers keep valid check digits, addresses stay addresses and
dates stay dates.  A phone number keeps its country code, an account number its
country and letters.  Mail
addresses and credentials, which are no numbers, get keyed hashes in their
usual shape.

Defined cases: a null text stays null; numbers that fail their check (a card's
check digit, an address part over 255, a day that doesn't exist, a social
security number never given out) are left alone; dates with slashes are read day
first, and month first where only that gives a day; other columns pass through unchanged,
but for one named ``n_replaced``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Possessive, because a group that may be given back takes a stack frame for every round.
MAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Without quotes a credential has a digit or a capital after a small letter; ordinary words have neither.
SECRET = (
    r"(?:AKIA[A-Z0-9]{16}|(?i:password|passwd|secret|api_key|token)\s*[=:]\s*"
    r"(?:\"[A-Za-z0-9_/+-]{8,}\"?|(?=[A-Za-z_/+-]*\d|[A-Za-z0-9_/+-]*[a-z][A-Z])[A-Za-z0-9_/+-]{8,}\"?))"
)
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})"
PHONE = r"\+?\d{1,3}[ .-]\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\(\d{3}\) ?\d{3}[.-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
#: Any country's number, with its code: 8 to 15 digits.
ABROAD = r"\+\d(?:[ .()-]{0,2}\d){7,14}"
COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
#: Countries by the length of their bank account numbers.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT = "(?:" + "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNTS.items()) + ")(?![A-Za-z0-9])"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
#: Matches begin where no word, number or name is under way, which also spares most places a closer look.
FOUND = rf"(?<![A-Za-z0-9._%+-])(?:{MAIL}|{SECRET}|{ACCOUNT}|(?:{ADDRESS}|{DATE})(?!\d|\.\d)|(?:{SOCIAL}|{PHONE}|{ABROAD}|{CARD})(?!\d))"
#: Every match has one of these, and most texts have none.
HINT = r"[0-9@=:]|AKIA"
#: 200 years of days, a number that splits into two factors for the network.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _number(key: str, *parts: Column) -> Column:
    """A keyed hash as a number below 2**48."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 12), 16, 10).cast("long")


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of 0 .. left * right - 1; halves are added to in turn, by a hash of the other half."""
    low = F.pmod(value, right)
    # The division is exact, but only decimals keep all digits of a long one.
    high = ((value - low).cast("decimal(20,0)") / right.cast("decimal(20,0)")).cast("long")

    def step(at: Column, n: Column) -> Column:
        new_left = F.pmod(at["l"] + _number(key, F.lit(kind), n, at["r"]), left)
        new_right = F.pmod(at["r"] + _number(key, F.lit(kind), n, at["l"]), right)
        return F.when(n % 2 == 0, F.struct(new_left.alias("l"), at["r"].alias("r"))).otherwise(F.struct(at["l"].alias("l"), new_right.alias("r")))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), F.struct(high.alias("l"), low.alias("r")), step, lambda at: at["l"] * right + at["r"])


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (18 at most)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    ten_to = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    return F.lpad(permute(digits.cast("long"), ten_to(half), ten_to(size - half), key, kind).cast("string"), size, F.lit("0"))


def check_sum(digits: Column) -> Column:
    """The sum that a valid card number has divisible by ten: every second digit from the right counts double."""
    size = F.length(digits)
    digit = lambda i: F.substring(digits, size - i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(F.pmod(digit(i) * 2, F.lit(10)) + F.floor(digit(i) / 5).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + value(i))


def _refill(shape: Column, digits: Column) -> Column:
    """The shape with its digits replaced one by one."""
    before = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), r"\D", ""))
    at = lambda i: F.substring(shape, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.when(at(i).rlike(r"\d"), F.substring(digits, before(i), F.lit(1))).otherwise(at(i))), "")


def _card(found: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        last = lambda b: F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")
        new = _with(_with(body, lambda b: F.concat(b, last(b))), lambda new: _refill(found, new))
        return F.when(F.pmod(check_sum(digits), F.lit(10)) == 0, new).otherwise(found)

    return _with(F.regexp_replace(found, r"\D", ""), changed)


def _phone(found: Column, key: str) -> Column:
    """The last ten digits change, or all after the country code of a number from abroad."""

    def changed(digits: Column) -> Column:
        kept = F.when(found.rlike(f"^(?:{PHONE})$"), F.length(digits) - 10).otherwise(F.length(F.regexp_extract(F.concat(F.lit("+"), digits), COUNTRY, 1)))
        return F.concat(F.substring(digits, F.lit(1), kept), _permuted_digits(F.substring(digits, kept + 1, F.length(digits) - kept), key, "phone"))

    return _with(_with(F.regexp_replace(found, r"\D", ""), changed), lambda new: _refill(found, new))


def _social(found: Column, key: str) -> Column:
    """Another number that can be given out: areas 001 to 899 without 666, no part of zeros only."""
    area, group, serial = (F.substring(found, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - (area > 666).cast("long")
    number = (rank * 99 + group - 1) * 9999 + serial - 1
    digits = lambda n, size: F.lpad(n.cast("string"), size, "0")

    def parts(new: Column) -> Column:
        upper = F.floor(new / 9999)
        area = F.floor(upper / 99) + 1
        return F.concat_ws("-", digits(area + (area >= 666).cast("long"), 3), digits(upper % 99 + 1, 2), digits(new % 9999 + 1, 4))

    return F.when(valid, _with(permute(number, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), key, "social"), parts)).otherwise(found)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, its first four characters last and letters counting from 10; 1 if it is valid."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), lambda total, c: F.pmod(total * F.when(value(c) > 9, 100).otherwise(10) + value(c), F.lit(97)))


def _account(found: Column, key: str) -> Column:
    """The digits after the check digits change, in two halves, and the check digits with them."""

    def changed(account: Column) -> Column:
        digits = F.regexp_replace(F.substring(account, F.lit(5), F.length(account)), r"\D", "")
        half = F.floor(F.length(digits) / 2).cast("int")
        new = F.concat(_permuted_digits(F.substring(digits, F.lit(1), half), key, "bank"), _permuted_digits(F.substring(digits, half + 1, F.length(digits)), key, "account"))
        filled = lambda check: lambda new: _refill(found, F.concat(check, new))
        plain = lambda new: F.regexp_replace(filled(F.lit("00"))(new), " ", "")
        check = lambda new: F.lpad((98 - _remainder(plain(new))).cast("string"), 2, "0")
        return F.when(_remainder(account) == 1, _with(new, lambda new: _with(check(new), lambda two: filled(two)(new)))).otherwise(found)

    return _with(F.regexp_replace(found, " ", ""), changed)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    half = F.lit(65536).cast("long")
    dotted = lambda new: F.concat_ws(".", *[F.shiftright(new, n).bitwiseAND(F.lit(255)).cast("string") for n in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p < 256), _with(permute(number, half, half, key, "address"), dotted)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    left, right = (F.lit(f).cast("long") for f in DAY_FACTORS)
    move = lambda number: permute(number, left, right, key, "date")
    on = lambda number: F.date_add(first, number.cast("int"))
    read = lambda shape: F.try_to_timestamp(found, F.lit(shape)).cast("date")

    def changed(day: Column, shape: str, again: bool = False) -> Column:
        number = F.date_diff(day, first).cast("long")
        new = move(number)
        if again:  # on to a day after the 12th, so that the date cannot be read day first
            new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), new, lambda at, _: F.when(F.dayofmonth(on(at)) > 12, at).otherwise(move(at)))
        return F.when(number.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1), F.date_format(on(new), shape))

    day_first = read("dd/MM/yyyy")
    slashed = F.when(day_first.isNotNull(), changed(day_first, "dd/MM/yyyy")).otherwise(changed(read("MM/dd/yyyy"), "MM/dd/yyyy", again=True))
    return F.coalesce(F.when(found.contains("/"), slashed).otherwise(changed(read("yyyy-MM-dd"), "yyyy-MM-dd")), found)


def _hashed(found: Column, key: str, kind: str, size: int) -> Column:
    return F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), found), 256), 1, size)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``FOUND``."""
    name = F.regexp_extract(found, r"^(AKIA|\w+\s*[=:]\s*\"?)", 1)
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), F.concat(F.lit("u"), _hashed(F.lower(found), key, "mail", 12), F.lit("@example.com")))
        .when(is_a(SECRET), F.concat(name, F.upper(_hashed(found, key, "secret", 16)), F.when(found.endswith('"'), F.lit('"')).otherwise(F.lit(""))))
        .when(is_a(ACCOUNT), _account(found, key))
        .when(is_a(SOCIAL), _social(found, key))
        .when(is_a(ADDRESS), _address(found, key))
        .when(is_a(DATE), _date(found, key))
        .when(is_a(f"{PHONE}|{ABROAD}"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of values that changed.

    The text is cut at the matches and joined again around their pseudonyms.
    """
    names = [c for c in docs.columns if c != "n_replaced"]
    found = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))).otherwise(F.array().cast("array<string>"))
    cut = docs.withColumn("_found", found).withColumn("_between", F.when(F.size("_found") > 0, F.split(text, FOUND, -1)))
    replaced = cut.withColumn("_new", F.transform("_found", lambda found: pseudonym(found, key)))
    joined = F.array_join(F.flatten(F.transform("_between", lambda part, i: F.array(part, F.coalesce(F.get("_new", i), F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda different: different))
    return replaced.select(
        *[F.when(F.size("_found") > 0, joined).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in names],
        F.when(F.col(text).isNull(), F.lit(0)).otherwise(changed).cast("long").alias("n_replaced"),
    )
