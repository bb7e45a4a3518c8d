"""Secrets in texts, found by regular expressions behind a trigram index.

Most texts cannot match most rules.  From each rule's pattern a Boolean query
over trigrams is derived that every match satisfies; an inverted index from
trigrams to texts answers it, and only the texts found are searched with the
pattern.  A pattern without mandatory trigrams is searched for everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import free_name, let
from pitwall.sources.tables import read_table

TEXTS_IN_BLOCK = 16_384
"""About how many texts the postings of one index block cover."""

_ALTERNATIVES = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group (0: the whole match)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _all_of(parts) -> tuple | None:
    parts = tuple(dict.fromkeys(p for p in parts if p is not None))
    return ("and", parts) if parts else None


def _any_of(parts) -> tuple | None:
    parts = tuple(dict.fromkeys(parts))
    return None if not parts or None in parts else ("or", parts)


def _within(texts: set[str]) -> tuple | None:
    """Query that holds wherever one of ``texts`` occurs."""
    return _any_of(_all_of(("has", t[i : i + 3]) for i in range(len(t) - 2)) for t in sorted(texts))


def _texts(code, value) -> set[str] | None:
    """The few texts that one element of a pattern can match, in lower case; None if they are too many to list."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and len(value) <= 8 and all(kind is op.LITERAL for kind, _ in value):
        return {chr(c).lower() for _, c in value}
    if code is op.SUBPATTERN:
        return _sequence(value[-1])[0]
    if code is op.BRANCH:
        found = [_sequence(branch)[0] for branch in value[1]]
        return None if None in found else set().union(*found)
    if code is op.MAX_REPEAT and value[1] == 1:
        once = _sequence(value[2])[0]
        return once if once is None or value[0] else once | {""}
    return None


def _inner(code, value) -> tuple | None:
    """Query for an element whose texts cannot be listed."""
    if code is op.SUBPATTERN:
        return _sequence(value[-1])[1]
    if code is op.BRANCH:
        return _any_of(_sequence(branch)[1] for branch in value[1])
    if code is op.MAX_REPEAT and value[0] > 0:
        return _sequence(value[2])[1]
    return None


def _sequence(elements) -> tuple[set[str] | None, tuple | None]:
    """All texts that a sequence matches, if they are few, and its trigram query."""
    run, needed, listed = {""}, [], True
    for code, value in elements:
        texts = _texts(code, value)
        if texts is not None and len(run) * len(texts) <= _ALTERNATIVES:
            run = {a + b for a in run for b in texts}
            continue
        needed += [_within(run), _inner(code, value) if texts is None else None]
        run, listed = texts or {""}, False
    return (run if listed else None), _all_of([*needed, _within(run)])


def trigram_query(pattern: str) -> tuple | None:
    """Boolean query over lower-case trigrams that every match of ``pattern`` satisfies.

    A query is ``("has", trigram)``, ``("and", queries)`` or ``("or",
    queries)``; None if the pattern has no mandatory trigrams.
    """
    return _sequence(_parser.parse(pattern))[1]


def _trigrams(query: tuple) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*map(_trigrams, query[1]))


def trigram_index(docs: DataFrame, text_column: str, trigrams: list[str]) -> DataFrame:
    """Inverted index of ``trigrams``: one row per ``block`` of texts, one column of text keys per trigram.

    Texts are known by their 64-bit hash, so copies count once.
    """
    blocks = 1 + docs.count() // TEXTS_IN_BLOCK
    wanted = F.array(*map(F.lit, trigrams))
    present = let(F.lower(text_column), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    key = F.xxhash64(text_column)
    entries = docs.select(key.alias("key"), F.explode(present).alias("trigram"))
    postings = entries.groupBy(F.pmod("key", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("key").alias("keys"))
    return postings.groupBy("block").pivot("trigram", trigrams).agg(F.first("keys"))


def _answer(query: tuple) -> Column:
    """Text keys that satisfy ``query``, from the posting columns of an index row."""
    if query[0] == "has":
        return F.coalesce(F.col(f"`{query[1]}`"), F.array().cast("array<bigint>"))
    merge = F.array_intersect if query[0] == "and" else F.array_union
    answer = _answer(query[1][0])
    for part in query[1][1:]:
        answer = merge(answer, _answer(part))
    return answer


def candidates(docs: DataFrame, text_column: str, queries: dict[str, tuple]) -> DataFrame:
    """Texts that may match: ``key`` and the array ``kinds`` of the queries that hold for it."""
    index = trigram_index(docs, text_column, sorted(set().union(*map(_trigrams, queries.values()))))
    labelled = lambda keys, kind: F.transform(keys, lambda key: F.struct(key.alias("key"), F.lit(kind).alias("kind")))
    found = [labelled(_answer(query), kind) for kind, query in queries.items()]
    return index.select(F.explode(F.concat(*found)).alias("hit")).groupBy("hit.key").agg(F.collect_set("hit.kind").alias("kinds"))


_SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``rule``, without those that are too short."""
    pattern = F.lit(f"({rule.pattern})")  # a group around all makes the whole match group 1
    matches = F.regexp_extract_all(text, pattern, F.lit(1))
    measured = F.regexp_extract_all(text, pattern, F.lit(1 + rule.group)) if rule.group else matches

    def place(found: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        step = lambda done, x: let(
            done["end"] + F.length(x["0"]),
            lambda start: F.struct(
                (start + F.length(x["1"])).alias("end"),
                F.when(
                    F.length(x["2"]) >= rule.least,
                    F.concat(done["spans"], F.array(F.struct(start, F.lit(rank), start + F.length(x["1"]), F.lit(rule.kind)).cast(_SPAN))),
                ).otherwise(done["spans"]).alias("spans"),
            ),
        )
        parts = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("0"), found.alias("1"), measured.alias("2")), lambda x: x)
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.aggregate(parts, start, step, lambda done: done["spans"])

    return let(matches, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(f"array<{_SPAN}>")))


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add to every document the array ``name`` of its secrets.

    Each has ``start`` and ``end`` (characters, end exclusive), ``kind`` and
    the ``rank`` of its rule; they are ordered by start, then rank.  A null
    text counts as empty.  Different kinds may overlap.  A name that is taken
    gets a trailing underscore.
    """
    queries = {rule.kind: q for rule in rules if (q := trigram_query(rule.pattern))}
    key, kinds, name = free_name(docs, "key"), free_name(docs, "kinds"), free_name(docs, name)
    may = candidates(docs.where(F.col(text_column).isNotNull()), text_column, queries).withColumnsRenamed({"key": key, "kinds": kinds})
    marked = docs.withColumn(key, F.xxhash64(text_column)).join(may, key, "left")
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    found = [
        F.when(F.array_contains(kinds, rule.kind), _spans(text, rule, rank)).otherwise(none) if rule.kind in queries else _spans(text, rule, rank)
        for rank, rule in enumerate(rules)
    ]
    return marked.withColumn(name, F.sort_array(F.concat(*found))).select(*docs.columns, name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document in the ``documents`` table: counts, spans, and a digest of the base kinds' spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(rule.kind) for rule in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
