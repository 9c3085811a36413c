"""Quality rules: how far a document's characters and common words are from its language's usual mix.

Each document gets two histograms: characters by class, and the most common words of the
supported languages against all other words. A language reference is the median class mix and
the pooled common-word mix of the corpus's own documents in that language that pass the base
rules; the median ignores junk as long as most documents are text. The Jensen-Shannon distance to
the reference of a document's own language decides. A language that is unknown or has too few
documents has no reference; its documents are held against the nearest of all references. Short
texts give noisy histograms, so each distance has a minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let, listed, quoted

# Frequent function words of English, French, Spanish and German.
COMMON_WORDS = sorted({
    *"the of and to a in is that it for was on with as be by".split(),
    *"de la le et les des en un du une que pour est par qui dans".split(),
    *"de la que el en y los se del las un por con no su una".split(),
    *"der die und in den von zu das mit sich des auf für ist im nicht".split()})
MAX_CHAR_DISTANCE = 0.16
MAX_WORD_DISTANCE = 0.45
MIN_CHARS = 200
MIN_WORDS = 100
MIN_DOCUMENTS = 20
_WHITE = "[ \\t-\\r]+"
_POSITION_BITS = 24


def _words(text: str) -> str:
    return f"filter(split({text}, {quoted(_WHITE)}), w -> w <> '')"


def _char_mix(text: str) -> str:
    """Characters by class: a-z, white space, A-Z, beyond ASCII, sentence marks, other symbols.

    Digits are left out, as numbers and ids are no sign of poor text. Each step removes one class
    and looks only at what is left. The last two values are the symbols that quality rules count,
    and all characters.
    """
    classes = ["[a-z]+", _WHITE, "[A-Z]+", "[^\\x00-\\x7F]+", "[0-9]+", "[.,;:'\"!?()-]+"]
    names = [f"c{i}" for i in range(len(classes) + 1)]
    counted = [f"length({names[i]}) - length({names[i + 1]})" for i in range(len(classes)) if i != 4]
    body = (f"array({', '.join(counted)}, length({names[-1]}), "
            f"length({names[-1]}) - length(regexp_replace({names[-1]}, '[#*$%&|<>]+', '')), length({names[0]}))")
    for i in reversed(range(len(classes))):
        body = let(names[i + 1], f"regexp_replace({names[i]}, {quoted(classes[i])}, '')", body)
    return let(names[0], text, body)


def _word_mix(words: str) -> str:
    """How often each common word occurs, then how many other words there are."""
    each = ", ".join(f"size(filter(found, w -> w = {quoted(x)}))" for x in COMMON_WORDS)
    return let("found", f"filter({words}, w -> w IN ({listed(COMMON_WORDS)}))",
               f"array({each}, size({words}) - size(found))")


def _repeated_words(words: str) -> str:
    """Words inside a three-word window that occurs twice or more.

    If all windows have different hashes, there are none. Otherwise windows are sorted by a hash
    that carries their position; neighbours with one hash are compared word by word, and the
    places of equal ones are laid over each other.
    """
    low = (1 << _POSITION_BITS) - 1
    hashes = (f"IF(size({words}) < 3, cast(array() AS array<bigint>), transform(sequence(0, size({words}) - 3), "
              f"i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2])))")
    here, there = f"cast(k & {low}L AS int)", f"cast(s[{{}}] & {low}L AS int)"

    def same(j: str) -> str:
        other = there.format(j)
        return (f"((k ^ s[{j}]) & {~low}L) = 0 AND "
                + " AND ".join(f"{words}[{here} + {d}] = {words}[{other} + {d}]" for d in range(3)))

    places = (f"sort_array(transform(filter(s, (k, j) -> (j > 0 AND {same('j - 1')}) OR "
              f"(j < size(s) - 1 AND {same('j + 1')})), k -> {here}))")
    covered = (f"aggregate({places}, named_struct('n', 0, 'to', 0), (a, p) -> "
               "named_struct('n', a.n + 3 - greatest(0, a.to - p), 'to', p + 3), a -> a.n)")
    ordered = f"sort_array(transform(h, (x, i) -> (x & {~low}L) | i))"
    return let("h", hashes, f"IF(size(array_distinct(h)) = size(h), 0, {let('s', ordered, covered)})")


def _repeated_lines(text: str) -> str:
    return let("lines", f"filter(split({text}, '\\n'), l -> l rlike '[^ \\\\t-\\\\r]')", "size(lines) - size(array_distinct(lines))")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, n: a + n)
    return F.transform(F.array(total), lambda t: F.transform(counts, lambda n: n / F.greatest(t, F.lit(1))))[0]


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms whose shares add up to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def language_references(docs: DataFrame) -> dict[str, dict]:
    """The usual character and common-word mix of each language, from all documents of ``docs``.

    Only documents past the base rules count, and a language needs ``MIN_DOCUMENTS`` of them.
    """
    text = "coalesce(text, '')"
    passed = let("v", _words(text), f"size(v) >= 50 AND 100 * {_repeated_words('v')} <= 50 * size(v)")
    usable = docs.where((F.col("lang") != "") & (F.length("text") >= MIN_CHARS)).where(passed)
    mixes = usable.select("lang", F.slice(F.expr(_char_mix(text)), 1, 6).alias("chars"),
                        F.expr(let("v", _words(text), _word_mix("v"))).alias("words"))
    shares = mixes.select("lang", _shares(F.col("chars")).alias("chars"), "words")
    found = shares.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.array(*(F.percentile_approx(F.col("chars")[i], 0.5, 1000) for i in range(6))).alias("chars"),
        F.array(*(F.sum(F.col("words")[i]) for i in range(len(COMMON_WORDS) + 1))).alias("words"))
    return {r["lang"]: {name: [x / (sum(r[name]) or 1) for x in r[name]] for name in ("chars", "words")}
            for r in found.where(F.col("n") >= MIN_DOCUMENTS).collect()}


def _known(references: dict[str, dict]) -> Column:
    """The references as a constant map."""
    def shares(values: list[float]) -> str:
        return f"array({', '.join(f'{x!r}D' for x in values)})"
    return F.expr("map(" + ", ".join(
        f"{quoted(lang)}, named_struct('chars', {shares(r['chars'])}, 'words', {shares(r['words'])})"
        for lang, r in references.items()) + ")")


def quality_of(references: dict[str, dict]) -> Column:
    """Quality measures of the column text against the reference of the column lang, as a struct.

    Fields: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in repeated three-word windows), base_failed (under 50 words, or more
    than half of them repeated), char_distance and word_distance (null below the minimum length or
    without any reference), kept. A null or empty text has no words and fails.
    """
    counts = let("t", "coalesce(text, '')", let("v", _words("t"), (
        "named_struct('n_words', cast(size(v) AS bigint), 'chars', " + _char_mix("t") + ", 'words', " + _word_mix("v")
        + ", 'n_dup_lines', cast(" + _repeated_lines("t") + " AS bigint), 'n_repeat_words', cast("
        + _repeated_words("v") + " AS bigint))")))

    def judged(m: Column) -> Column:
        n, chars = m["n_words"], F.slice(m["chars"], 1, 6)
        failed = (n < 50) | (100 * m["n_repeat_words"] > 50 * n)
        shares = F.struct(_shares(chars).alias("chars"), _shares(m["words"]).alias("words"))

        def against(r: Column, own: Column) -> Column:
            char, word = _distance(own["chars"], r["chars"]), _distance(own["words"], r["words"])
            return F.struct((char + word).alias("both"), char.alias("char"), word.alias("word"))

        def verdict(best: Column) -> Column:
            char = F.when(m["chars"][7] >= MIN_CHARS, best["char"])
            word = F.when(n >= MIN_WORDS, best["word"])
            far = F.coalesce(char > MAX_CHAR_DISTANCE, F.lit(False)) | F.coalesce(word > MAX_WORD_DISTANCE, F.lit(False))
            return F.struct(
                n.alias("n_words"), (m["chars"][7] - m["chars"][1]).cast("long").alias("word_chars"),
                m["chars"][6].cast("long").alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
                m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                char.alias("char_distance"), word.alias("word_distance"), (~failed & ~far).alias("kept"))

        if references:
            known = _known(references)
            language = F.try_element_at(known, F.col("lang"))
            fitting = F.when(language.isNotNull(), F.array(language)).otherwise(F.map_values(known))
            best = F.transform(F.array(shares), lambda own: F.array_min(
                F.transform(fitting, lambda r: against(r, own))))[0]
        else:
            best = F.lit(None).cast("struct<both:double,char:double,word:double>")
        return F.transform(F.array(best), verdict)[0]

    return F.transform(F.array(F.expr(counts)), judged)[0]


def quality(docs: DataFrame) -> DataFrame:
    """Judge every document: doc_id and the fields of ``quality_of``.

    ``docs`` needs doc_id, text and lang; the references come from all of its rows.
    """
    return (docs.select("doc_id", quality_of(language_references(docs)).alias("quality"))
            .select("doc_id", "quality.*"))
