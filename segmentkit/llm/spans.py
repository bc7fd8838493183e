"""Text spans found by patterns, as array columns built from Spark's own functions.

A span is a struct of start and end (code points, end exclusive), found (the matched text),
value (one of the pattern's groups), before (the last characters ahead of it) and after (the
next character).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 12
BOUND = (1 << 31) - 1  # beyond any position
SPAN = "array<struct<start:int,end:int,found:string,value:string,before:string,after:string>>"
PART = 128  # array elements or characters x 8 handled at a time, so that long lists aren't copied at every step


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an integer array the combination of all elements up to it, from 0."""
    nothing = F.array().cast("array<int>")

    def add(state: Column, value: Column) -> Column:
        return _with(combine(state["at"], value), lambda at: F.struct(
            at.alias("at"), F.concat(state["all"], F.array(at)).alias("all")))

    def add_part(state: Column, part: Column) -> Column:
        return _with(F.aggregate(part, F.struct(state["at"].alias("at"), nothing.alias("all")), add), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["all"], done["all"]).alias("all")))

    parts = _with(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / PART).cast("int")), lambda k: F.slice(v, k * PART + 1, PART)))
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("all")), add_part, lambda state: state["all"])


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``; none for a null.

    The text between the matches and the matches themselves give the positions by their lengths.
    """
    def zipped(found: Column, between: Column) -> Column:
        value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), group)
        return F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("found"), value.alias("value"),
                            F.slice(between, 2, F.size(found)).alias("next"))

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["found"]))
        return _with(_running(sizes, lambda a, b: a + b), lambda ends: F.transform(parts, lambda p, k: F.struct(
            (F.get(ends, k) - F.length(p["found"])).alias("start"), F.get(ends, k).alias("end"), p["found"].alias("found"),
            p["value"].alias("value"), F.right(p["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(p["next"], F.lit(1)).alias("after"))))

    spans = _with(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: _with(
        F.split(text, pattern, -1), lambda between: _with(zipped(found, between), placed)))
    return F.when(text.rlike(pattern), spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with any span of the array ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that share no character with any of ``others``, in order of their starts.

    In that order, a span is met from the left if another one before it ends beyond its start, and
    from the right if another one after it starts before its end.
    """
    def chosen(both: Column) -> Column:
        ends = F.transform(both, lambda s: F.when(s["mine"], 0).otherwise(s["end"]))
        # Counted down from a bound, so that the greatest is the nearest start.
        starts = F.transform(F.reverse(both), lambda s: F.when(s["mine"], 0).otherwise(F.lit(BOUND) - s["start"]))
        return _with(_running(ends, F.greatest), lambda left: _with(
            F.reverse(_running(starts, F.greatest)), lambda right: F.transform(F.filter(both, lambda s, k: (
                s["mine"] & (F.get(left, k) <= s["start"]) & (F.lit(BOUND) - F.get(right, k) >= s["end"]))), lambda s: s["span"])))

    def marked(spans: Column, mine: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(mine).alias("mine"), s.alias("span")))

    both = F.array_sort(F.concat(marked(spans, True), marked(others, False)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _with(both, chosen)).otherwise(spans)


def listed(spans: Column, order: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined, sorted by the fields in ``order``.

    The spans need the fields kind, rank (the kind's place among the kinds), start and end.
    """
    rows = F.array_sort(F.transform(spans, lambda s: F.struct(
        *[s[name].alias(name) for name in order], s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def cut_out(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one mark.

    Positions are looked up in pieces of equal length, as a long text has no index of characters.
    """
    size = PART * 8

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(c / size).cast("int") for c in (start, end))
        head, tail = F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, last), F.lit(""))
        return F.when(first == last, F.substring(head, start % size + 1, end - start)).otherwise(F.concat(
            F.substring(head, start % size + 1, F.lit(size)),
            F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
            F.substring(tail, F.lit(1), end % size)))

    def redacted(ordered: Column, pieces: Column, ends: Column) -> Column:
        starts = F.concat(F.transform(ordered, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.zip_with(F.concat(F.array(F.lit(0)), ends), starts, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.array_join(F.transform(F.filter(gaps, lambda g: g["a"] <= g["b"]),
                                        lambda g: between(pieces, g["a"], g["b"])), mark)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    cut = _with(ordered, lambda o: _with(pieces, lambda p: _with(
        _running(F.transform(o, lambda s: s["end"]), F.greatest), lambda ends: redacted(o, p, ends))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
