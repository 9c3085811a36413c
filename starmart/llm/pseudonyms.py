"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates go through a Feistel network over exactly the values of their format, so the
result is again a valid value of that format, different values stay different, and equal values
get equal pseudonyms in every document. Without the key the mapping can't be undone.

=============  ===============================================  ==============================
kind           found as                                         permuted over
=============  ===============================================  ==============================
card           13 to 19 digits with a right Luhn check digit,   all digits but the last, which
               in one run or in groups of 4-4-4-1 to 7, 4-6-5   is the new check digit
               or 4-6-4 with single spaces or hyphens
phone          ten digits in groups of 3-3-4, or in one run     the digits after the country
               that is a North American number; + and a         code or the French leading 0
               country code with 7 to 11 digits, usual
               separators allowed; 0 and nine digits in pairs,
               as in France
national id    3-2-4 digits with hyphens                        the nine digits
address        IPv4 with numbers up to 255                      all 2^32 addresses
date           YYYY-MM-DD or DD/MM/YYYY or MM/DD/YYYY           the days from 1900 to 2099
               that exists
=============  ===============================================  ==============================

E-mail addresses and hexadecimal credentials of 32 to 64 characters have no number to permute;
they become keyed hashes. All work is done by Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let, quoted

ROUNDS = 10
# A domain name has at most 127 labels; the bound also keeps the matcher's stack small.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
DATE = r"(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2})(?![0-9])"
NATIONAL_ID = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
FRENCH = r"0[1-9](?:[ .-][0-9]{2}){4}(?![0-9]|[.-][0-9])"
_DIGIT = r"(?:(?:[ ./-]|[ ]?\(|\)[ ]?)?[0-9])"
PHONE = (r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|[2-9][0-9]{2}[2-9][0-9]{6}(?![0-9A-Za-z]|[.,-][0-9])"
         rf"|\+(?:33{_DIGIT}{{9}}|{COUNTRY}{_DIGIT}{{7,11}})(?![0-9A-Za-z]|[./-][0-9])|{FRENCH})")
CARD = (r"(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})"
        r"(?![0-9A-Fa-f])")
CREDENTIAL = r"(?=[0-9A-Fa-f]*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
PERSONAL = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![0-9A-Za-z.+-])(?:{ADDRESS}|{DATE}|{NATIONAL_ID}|{PHONE}|{CARD}"
            rf"|{CREDENTIAL})")

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # to 2099-12-31 there are 73,049 = 17 * 4,297 days


def _digest(kind: str, value: str) -> str:
    return f"sha2(concat_ws('|', key, '{kind}', {value}), 256)"


def _permuted(kind: str, left: str, right: str, left_size: str, right_size: str) -> str:
    """SQL of a Feistel network on (left, right): each round adds a keyed value of one side to the other."""
    drawn = f"cast(conv(substr({_digest(kind, 'i, s.y')}, 1, 15), 16, 10) AS bigint)"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('x', {left}, 'y', {right}, 'm', {left_size}, 'n', {right_size}), "
            f"(s, i) -> named_struct('x', s.y, 'y', (s.x + {drawn}) % s.m, 'm', s.n, 'n', s.m))")


def _digits(kind: str, digits: str) -> str:
    """SQL that permutes a string of 2 to 19 digits among those of its length."""
    half, rest = f"cast(length({digits}) DIV 2 AS int)", f"(length({digits}) - cast(length({digits}) DIV 2 AS int))"
    power = "cast(rpad('1', {} + 1, '0') AS bigint)"
    network = _permuted(kind, f"cast(left({digits}, {half}) AS bigint)", f"cast(right({digits}, {rest}) AS bigint)",
                        power.format(half), power.format(rest))
    return let("p", network, f"concat(lpad(cast(p.x AS string), {half}, '0'), lpad(cast(p.y AS string), {rest}, '0'))")


def _refilled(shape: str, digits: str) -> str:
    """SQL that puts new digits into the places of the old ones, keeping all other characters."""
    return let("f", digits, (
        f"aggregate(sequence(1, length({shape})), named_struct('t', '', 'k', 1), (s, i) -> "
        f"IF(substr({shape}, i, 1) BETWEEN '0' AND '9', "
        f"named_struct('t', concat(s.t, substr(f, s.k, 1)), 'k', s.k + 1), "
        f"named_struct('t', concat(s.t, substr({shape}, i, 1)), 'k', s.k)), s -> s.t)"))


def _luhn(digits: str) -> str:
    """SQL of the check digit that makes ``digits`` plus one digit a valid card number."""
    value = f"cast(substr({digits}, i, 1) AS int)"
    doubled = f"IF((length({digits}) - i) % 2 = 0, IF({value} > 4, 2 * {value} - 9, 2 * {value}), {value})"
    return f"(10 - aggregate(sequence(1, length({digits})), 0, (s, i) -> s + {doubled}) % 10) % 10"


def _card(m: str) -> str:
    """Permute a card number; digits that fail the Luhn check are no card and stay."""
    body = "left(d, length(d) - 1)"
    moved = let("e", _digits("card", body), _refilled(m, f"concat(e, cast({_luhn('e')} AS string))"))
    return let("d", f"regexp_replace({m}, '[^0-9]', '')",
               f"IF(cast(right(d, 1) AS int) = {_luhn(body)}, {moved}, {m})")


def _phone(m: str) -> str:
    """Permute the digits after the country code, or after the leading 0 of a French number."""
    pattern = quoted(rf"^(?:[+]({COUNTRY})|(?={FRENCH}$)(0))")
    code = f"concat(regexp_extract({m}, {pattern}, 1), regexp_extract({m}, {pattern}, 2))"
    rest = let("r", "substr(d, length(c) + 1)", _digits("phone", "r"))
    return let("d", f"regexp_replace({m}, '[^0-9]', '')",
               let("c", code, let("e", f"concat(c, {rest})", _refilled(m, "e"))))


def _national_id(m: str) -> str:
    return let("d", f"replace({m}, '-', '')", _refilled(m, _digits("national id", "d")))


def _address(m: str) -> str:
    part = "cast(split({}, '[.]')[{}] AS bigint)"
    network = _permuted("address", f"{part.format(m, 0)} * 256 + {part.format(m, 1)}",
                        f"{part.format(m, 2)} * 256 + {part.format(m, 3)}", "65536L", "65536L")
    return let("p", network, "concat_ws('.', p.x DIV 256, p.x % 256, p.y DIV 256, p.y % 256)")


def _date(m: str) -> str:
    """Permute a day's number since 1900 and write it as before; text that is no day stays.

    A slash date reads as day first, or else as month first; each reading is a format of its own.
    """
    days = f"datediff(day, date '{FIRST_DAY}', {{}})"
    left, right = DAYS
    walk = _permuted("date", f"cast({days.format('v.day')} DIV {right} AS bigint)",
                     f"cast({days.format('v.day')} % {right} AS bigint)", f"{left}L", f"{right}L")
    moved = let("p", walk, f"date_format(date_add(date '{FIRST_DAY}', cast(p.x * {right} + p.y AS int)), v.form)")
    choices = ", ".join(f"named_struct('day', cast(try_to_timestamp({m}, '{f}') AS date), 'form', '{f}')"
                        for f in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"))
    return let("v", f"try_element_at(filter(array({choices}), x -> x.day IS NOT NULL), 1)", f"coalesce({moved}, {m})")


def _pseudonym(m: str) -> str:
    def is_(pattern: str) -> str:
        return f"{m} rlike {quoted('^(?:' + pattern + ')$')}"

    return (f"CASE WHEN contains({m}, '@') THEN concat('p', left({_digest('email', f'lower({m})')}, 12), '@mail.invalid') "
            f"WHEN {is_(ADDRESS)} THEN {_address(m)} WHEN {is_(DATE)} THEN {_date(m)} "
            f"WHEN {is_(NATIONAL_ID)} THEN {_national_id(m)} "
            f"WHEN {is_(PHONE)} THEN {_phone(m)} WHEN {is_(CARD)} THEN {_card(m)} "
            f"ELSE left({_digest('credential', m)}, length({m})) END")


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal data in a text column; all other columns and rows stay as they are.

    ``key`` is the secret of the mapping. It reaches the tasks as the value of a subquery, so no
    plan shows it. A null or empty text stays, and so does a text without personal data.
    """
    hidden = "key"
    while hidden in docs.columns:
        hidden += "_"
    secret = docs.sparkSession.createDataFrame([(key,)], f"{hidden} string").scalar()
    rebuilt = let("m", f"regexp_extract_all(`{column}`, {quoted(PERSONAL)}, 0)", (
        f"array_join(zip_with(split(`{column}`, {quoted(PERSONAL)}), "
        f"transform(m, v0 -> {_pseudonym('v0')}), (gap, new) -> concat(gap, coalesce(new, ''))), '')"))
    rebuilt = rebuilt.replace("concat_ws('|', key,", f"concat_ws('|', `{hidden}`,")
    found = f"`{column}` rlike '[0-9@]' AND `{column}` rlike {quoted(PERSONAL)}"
    return (docs.withColumn(hidden, secret)
            .withColumn(column, F.expr(f"CASE WHEN {found} THEN {rebuilt} ELSE `{column}` END")).drop(hidden))
