"""Personal data in texts: fixed forms, and further identifiers found by bootstrapping from them.

E-mail and IP addresses, card and phone numbers have forms that a pattern and a check decide. They are also
the seeds of the second step: the two words before a seed are a lexical pattern, and so is the last of them alone. Other words
with digits may follow the same pattern. In a pattern, one mark stands for any word with a digit or an at sign and another for the
start of the text, so that records of labels and values have patterns too. Patterns and the values they introduce form a graph.
A few rounds pass confidence along it: a pattern is as good as the share of its values that are believed, and a value
is believed as much as its best pattern. For a single word, every plain word after it counts as a value that is not believed, or
else common words would be patterns. Believed values are identifiers wherever they stand, although no fixed form matches them.

All of it is native expressions, joins and aggregates. Each text is searched once, and its words are counted once. The graph has
one edge per distinct pair of pattern and value, counted before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.lineage import materialise

#: Kinds in the order in which spans with one start are listed; the last is what bootstrapping adds.
KINDS = ("email", "ip", "card", "phone", "id")

# Possessive quantifiers and the looks behind keep the search linear in long runs; the matches are those
# of the plain forms: name@label.label, four numbers with dots, digits with single spaces or hyphens, + and digits.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?=[0-9\x20-]{14})[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit or an at sign, for the graph.
_CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

#: Digits that make a word look like an identifier.
LEAST_DIGITS = 5
#: Believed values a pattern needs, and the confidence from which it adds identifiers.
LEAST_SEEDS = 10
CONFIDENCE = 0.8
ROUNDS = 3
#: Marks in patterns. Words with digits are candidates, so no other word looks like these.
_VALUE, _START = "0", "1"
_SPACE = r"[\x20\x09-\x0D]+"

#: Entries of an array that are put together at a time.
_BLOCK = 128
_SPANS = "array<struct<start: int, end: int, value: string, before: array<string>>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right doubled, digit sums added."""
    doubled = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    terms = F.transform(F.split(F.reverse(_digits(value)), ""), doubled)
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it appears."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` in runs of ``_BLOCK``. An array cannot grow in place, so long ones are built from short ones."""

    def cut(all_items: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(all_items), F.lit(_BLOCK)), lambda k: k < F.size(all_items))
        # Entries are picked one by one, because a slice would copy the whole array first.
        return F.transform(starts, lambda k: F.transform(F.sequence(k, F.least(k + _BLOCK, F.size(all_items)) - 1), lambda j: F.get(all_items, j)))

    return _let(items, cut)


def _running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number what ``add`` makes of it and all before it, beginning with zero. Blocks first, then inside each block."""
    fold = lambda values: F.aggregate(values, F.array(F.lit(0)), lambda done, n: F.array_append(done, add(F.element_at(done, -1), n)))

    def whole(inner: Column) -> Column:
        before = fold(F.transform(inner, lambda done: F.element_at(done, -1)))
        shifted = F.zip_with(inner, F.slice(before, F.lit(1), F.size(inner)), lambda done, first: F.transform(F.slice(done, 2, _BLOCK), lambda n: add(first, n)))
        return F.flatten(shifted)

    return _let(F.transform(_blocks(numbers), fold), whole)


def matches(text: Column, pattern: str, sign: str) -> Column:
    """All matches of a pattern with their code point offsets and the two words before each, where a mark stands for a match.

    The pieces between the matches tell where each match stands. ``sign`` is a character class of which every match holds
    a member; a text without one is not searched.
    """
    found = F.when(text.rlike(sign), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def read(piece: Column, value: Column) -> Column:
        named = lambda words: F.named_struct(
            F.lit("length"), F.length(piece) + F.length(value), F.lit("value"), value, F.lit("last"), F.try_element_at(words, F.lit(-1)), F.lit("second"), F.try_element_at(words, F.lit(-2))
        )
        return _let(_words(piece), named)

    def span(entries: Column, ends: Column) -> Column:
        # What stands before a piece: the mark of the match there, or of the start.
        mark = lambda i: F.when(i > 0, _VALUE).otherwise(_START)
        before = lambda e, i: F.when(e["last"].isNotNull(), F.array(F.coalesce(e["second"], mark(i)), e["last"])).otherwise(
            F.array(F.when(i > 0, F.coalesce(F.get(entries, i - 1)["last"], mark(i - 1))).otherwise(_START), mark(i))
        )
        return F.transform(entries, lambda e, i: F.struct(
            (F.get(ends, i) - F.length(e["value"])).alias("start"), F.get(ends, i).alias("end"), e["value"].alias("value"), before(e, i).alias("before")
        ))

    def place(values: Column) -> Column:
        pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        sums = lambda entries: _running(F.transform(entries, lambda e: e["length"]), lambda a, b: a + b)
        return _let(F.zip_with(pieces, values, read), lambda entries: _let(sums(entries), lambda ends: span(entries, ends)))

    return _let(found, lambda v: F.when(F.size(v) > 0, place(v)).otherwise(F.array().cast(_SPANS)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _SPACE), "")


def _beside(words: Column, base: Column) -> Column:
    """For each of ``words``, in order: whether it begins ``within`` a span of ``base``, and whether such a span ``starts`` in it.

    Words do not overlap. So in one list of both by place, only a word's right neighbour can start in it.
    """
    entry = lambda side: lambda s: F.named_struct(F.lit("at"), s["start"], F.lit("side"), F.lit(side), F.lit("end"), s["end"])
    merged = F.sort_array(F.concat(F.transform(words, entry(0)), F.transform(base, entry(1))))

    def flags(ordered: Column) -> Column:
        reach = _running(F.transform(ordered, lambda m: F.when(m["side"] == 1, m["end"]).otherwise(0)), F.greatest)

        def judged(reached: Column) -> Column:
            right = lambda k: F.get(ordered, k + 1)
            each = F.transform(ordered, lambda m, k: F.named_struct(
                F.lit("side"), m["side"], F.lit("within"), F.get(reached, k) > m["at"],
                F.lit("starts"), F.coalesce((right(k)["side"] == 1) & (right(k)["at"] < m["end"]), F.lit(False)),
            ))
            return F.filter(each, lambda e: e["side"] == 0)

        return _let(reach, judged)

    return _let(merged, flags)


def fixed_forms(text: Column) -> dict[str, Column]:
    """The spans of each kind with a fixed form; matches that fail their check are dropped."""
    checks = {
        "email": (_EMAIL, "@", lambda v: F.lit(True)),
        "ip": (_IP, "[0-9]", lambda v: F.forall(F.split(v, r"\."), lambda part: part.try_cast("double") <= 255)),
        "card": (_CARD, "[0-9]", lambda v: F.length(_digits(v)).between(14, 19) & _luhn(v)),
        "phone": (_PHONE, "[+]", lambda v: F.length(_digits(v)).between(10, 15)),
    }
    passing = lambda pattern, sign, check: F.filter(matches(text, pattern, sign), lambda span: check(span["value"]))
    return {kind: passing(*form) for kind, form in checks.items()}


def _search(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per document: ``base``, the spans with a fixed form, and ``candidates``, words with digits and their patterns."""
    full = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.coalesce(text, F.lit("")).alias("text"))
    forms = full.select("id", "text_hash", *(s.alias(k) for k, s in fixed_forms(F.col("text")).items()), matches(F.col("text"), _CANDIDATE, "[0-9@]").alias("words"))
    numbered = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    base = F.sort_array(F.concat(*map(numbered, KINDS[:4])))
    marks = (_VALUE, _START)
    # The pair needs one word at least; the single word is none of the marks.
    patterns = lambda before: F.filter(
        F.array(F.when(~before[0].isin(*marks) | ~before[1].isin(*marks), F.array_join(before, " ")), F.when(~before[1].isin(*marks), before[1])),
        lambda p: p.isNotNull(),
    )
    beside = F.zip_with("words", _beside(F.col("words"), F.col("base")), lambda w, b: F.struct(w.alias("w"), b["within"].alias("within"), b["starts"].alias("starts")))
    candidates = F.transform(
        F.filter(beside, lambda c: ~c["within"] & (c["starts"] | (F.length(_digits(c["w"]["value"])) >= LEAST_DIGITS))),
        lambda c: F.struct(
            c["w"]["start"].alias("start"), c["w"]["end"].alias("end"), F.regexp_replace(c["w"]["value"], r"^\p{Punct}+|\p{Punct}++$", "").alias("value"),
            patterns(c["w"]["before"]).alias("patterns"), c["starts"].alias("seed"),
        ),
    )
    return forms.select("id", "text_hash", base.alias("base"), "words").select("id", "text_hash", "base", candidates.alias("candidates"))


def believed_values(candidates: DataFrame, texts: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, confidence: float = CONFIDENCE) -> DataFrame:
    """The values that patterns of high confidence introduce, from rows of ``(patterns, value, seed)`` and the texts they stand in.

    ``least_seeds`` is the belief a pattern must gather, so that chance company does not make one.
    """
    found = materialise(
        candidates.select(F.explode("patterns").alias("pattern"), "value", "seed").groupBy("pattern", "value")
        .agg(F.max("seed").cast("double").alias("belief"), F.count(F.lit(1)).alias("times"))
    )
    # A pattern with fewer values than the seeds it needs can never be trusted.
    able = found.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.sum("times").alias("times")).where(F.col("n") >= least_seeds)
    words = texts.select(F.explode(_words(F.col(texts.columns[0]))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("all"))
    sizes = materialise(able.join(words, F.col("pattern") == F.col("word"), "left").select(
        "pattern", (F.col("n") + F.greatest(F.coalesce("all", F.lit(0)) - F.col("times"), F.lit(0))).alias("n")
    ))
    edges = materialise(found.join(sizes, "pattern").select("pattern", "value", "belief"))
    for _ in range(rounds):
        scored = (
            edges.groupBy("pattern").agg(F.sum("belief").alias("gathered")).where(F.col("gathered") >= least_seeds)
            .join(sizes, "pattern").select("pattern", (F.col("gathered") / (F.col("n") + 1)).alias("confidence"))
            .where(F.col("confidence") >= confidence)
        )
        reached = edges.join(scored, "pattern").groupBy("value").agg(F.max("confidence").alias("reached"))
        edges = materialise(edges.select("pattern", "value", "belief").join(reached, "value", "left").select("pattern", "value", F.greatest("belief", F.coalesce("reached", F.lit(0.0))).alias("belief"), "reached"))
    return edges.where("reached is not null").select("value").distinct()


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, text_hash, base, spans)`` for every row of ``docs``; both are arrays of (start, kind, end).

    ``kind`` numbers ``KINDS``, offsets are code points with the end excluded, and ``spans`` holds ``base`` and what
    bootstrapping adds. ``text_hash`` is the XXH64 of the text and tells rows with one id apart. Null and empty texts have
    no spans; repeated rows give repeated results. Other columns are not read.
    """
    searched = materialise(_search(docs, id_column, text))
    loose = searched.where(F.size("candidates") > 0).select("id", "text_hash", F.explode("candidates").alias("c")).select("id", "text_hash", "c.*")
    added = (
        loose.where(~F.col("seed")).join(believed_values(loose, docs.select(text)), "value", "left_semi")
        .select("id", "text_hash", F.struct("start", F.lit(4).alias("kind"), "end").alias("span"))
        .groupBy("id", "text_hash").agg(F.collect_set("span").alias("added"))
        .select(F.col("id").alias("found"), F.col("text_hash").alias("found_hash"), "added")
    )
    joined = searched.join(added, F.col("id").eqNullSafe(F.col("found")) & (F.col("text_hash") == F.col("found_hash")), "left")
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "added")))
    return joined.select(F.col("id").alias(id_column), "text_hash", "base", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; spans that overlap become one. Spans are ordered by start."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))

    def part(block: Column, done: Column) -> Column:
        """The text from ``done``, where the spans before this block end, to the end of its own spans."""
        last = F.greatest(done, F.array_max(F.transform(block, lambda s: s["end"])))
        return _let(text.substr(done + 1, last - done), lambda piece: F.aggregate(
            block, F.struct(done.alias("at"), F.lit("").alias("text")),
            lambda state, s: F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.when(s["start"] < state["at"], state["text"]).otherwise(
                    F.concat(state["text"], piece.substr(state["at"] - done + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
                ).alias("text"),
            ),
            lambda state: state["text"],
        ))

    def whole(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
        joined = lambda done: F.concat(
            F.array_join(F.transform(blocks, lambda block, k: part(block, F.when(k > 0, F.get(done, k - 1)).otherwise(0))), ""),
            text.substr(F.element_at(done, -1) + 1, F.length(text)),
        )
        return _let(_running(ends, F.greatest), joined)

    return F.when(F.size(spans) > 0, _let(_blocks(spans), whole)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
