"""Personal data in texts: checked formats, and identifiers found by the words that stand before known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table, written

#: Each kind's pattern. Possessive runs and look-behinds keep a search linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Which matches of a kind count, as SQL over the matched text x.
CHECKS = {
    "email": "true",
    "ip": rf"x rlike '^{_PART}(?:[.]{_PART}){{3}}$'",
    "card": "length(translate(x, ' -', '')) between 13 and 19 and luhn_check(translate(x, ' -', ''))",
    "phone": "length(translate(x, '+ ().-', '')) between 9 and 15",
}
#: What may be an identifier: a token with six digits or more, an address, or digits in groups.
_TOKEN = r"(?:[^\s0-9]*+[0-9]){6}\S*+|[^\s@]*+@\S++|[0-9]++(?:\.[0-9]++){3}|[+(]*+[0-9](?:[\x20().-]{0,2}[0-9]){5,}+"
#: A word with a letter before such a token; the token itself is not consumed.
CONTEXT = rf"(?<!\S)([^\s\p{{L}}]*+\p{{L}}\S*+)\s++(?=({_TOKEN}))"
ROUNDS = 3
LEAST_CONFIDENCE = 0.8
LEAST_INSTANCES = 5


def _let(name: str, value: str, body: str) -> str:
    """SQL that works ``value`` out once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _located(text: str, pattern: str) -> Column:
    """Start, end and text of each match, in code points, from the lengths of matches and of what lies between them.

    Lengths are summed within runs of 256 matches and over the runs before, so that a
    text full of numbers takes little more than linear time.
    """
    quoted = "r'" + pattern + "'"
    matches = f"""filter(zip_with(regexp_extract_all({text}, {quoted}, 0), split({text}, {quoted}, -1),
        (x, gap) -> struct(x, length(gap) + length(x) as step)), m -> m.x is not null)"""
    runs = "transform(sequence(0, int(size(m) div 256)), j -> aggregate(slice(m, j * 256 + 1, 256), 0, (a, e) -> a + e.step))"
    before = "transform(runs, (r, j) -> aggregate(slice(runs, 1, j), 0, (a, b) -> a + b))"
    ends = """transform(m, (e, i) -> struct(e.x as x, before[int(i div 256)]
        + aggregate(slice(m, int(i div 256) * 256 + 1, i % 256 + 1), 0, (a, f) -> a + f.step) as end))"""
    spans = f"transform({ends}, e -> struct(e.end - length(e.x) as start, e.end as end, e.x as x))"
    runs = runs.replace("j * 256", "int(j) * 256")
    found = _let("m", matches, _let("runs", runs, _let("before", before, spans)))
    return F.expr(
        f"case when {text} rlike {quoted} then {found} else cast(array() as array<struct<start: int, end: int, x: string>>) end"
    )


def _with_base(docs: DataFrame) -> DataFrame:
    """Adds an array of checked spans for each kind, and ``named``: tokens that may be identifiers, each with the word before."""
    found = {kind: _located("body", pattern) for kind, pattern in PATTERNS.items()}
    docs = docs.withColumns(found | {"leads": _located("body", CONTEXT)})
    checked = {kind: F.expr(f"filter({kind}, s -> exists(array(s.x), x -> {check}))") for kind, check in CHECKS.items()}
    docs = docs.withColumns(checked)
    tokens = F.expr(
        f"""if(size(leads) = 0, cast(array() as array<struct<start: int, end: int, x: string, lead: string>>),
            transform(zip_with(leads, regexp_extract_all(body, r'{CONTEXT}', 2),
                (s, x) -> struct(s.end as start, regexp_replace(x, '[^A-Za-z0-9]+$', '') as x, lower(rtrim(s.x)) as lead)),
            s -> struct(s.start as start, s.start + length(s.x) as end, s.x as x, s.lead as lead)))"""
    )
    docs = docs.withColumn("named", tokens)
    known = "exists(base, b -> b.start < s.end and b.end > s.start)"
    flagged = f"transform(named, s -> struct(s.start, s.end, s.x, s.lead, {known} as known))"
    return docs.withColumn("named", F.expr(_let("base", f"concat({', '.join(PATTERNS)})", flagged)))


def learn_contexts(tokens: DataFrame) -> DataFrame:
    """``lead``: the words that mostly stand before personal data, from ``tokens`` (lead, x, known).

    A word's confidence is the mean score of the distinct tokens after it; a token's is 1
    if its format is known, else its best word's confidence once that is high. Every
    round lets words vouch for tokens, and those for further words.
    """
    edges = written(tokens.groupBy("lead", "x").agg(F.max(F.col("known").cast("double")).alias("seed")), "contexts")
    scores = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        words = scores.groupBy("lead").agg(F.avg("score").alias("confidence"), F.count("*").alias("n"))
        words = words.where((F.col("n") >= LEAST_INSTANCES) & (F.col("confidence") >= LEAST_CONFIDENCE))
        vouched = edges.join(words, "lead").groupBy("x").agg(F.max("confidence").alias("best"))
        scores = edges.join(vouched, "x", "left").withColumn("score", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best")
    return written(words.select("lead"), "telling-words")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column of spans for each kind: ``email, ip, card, phone`` and ``id``.

    ``docs`` has ``doc_id`` and ``text``; the result has ``doc_id``, ``body`` (the text,
    empty for null) and the arrays of ``start, end, x``, in code points. ``id`` holds
    numbers of no known format with six digits or more that follow a word which mostly
    stands before personal data. Repeated rows give repeated results.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    found = _with_base(docs).withColumn("digest", F.md5("body"))
    tokens = written(found.select("digest", F.inline("named")), "named-tokens")
    unknown = tokens.where(~F.col("known") & F.col("x").rlike("^(?:[^0-9]*+[0-9]){6}"))
    # The spans depend on the text alone, so copies of a text share one row here.
    by_text = unknown.join(learn_contexts(tokens), "lead").groupBy("digest").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "x"))).alias("id"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, x: string>>)")
    return found.drop("leads", "named").join(by_text, "digest", "left").withColumn("id", F.coalesce("id", none)).drop("digest")


def span_list(kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, by kind and start, joined by commas."""
    return F.array_join(F.concat(*[F.expr(f"transform({k}, s -> concat('{k}:', s.start, ':', s.end))") for k in kinds]), ",")


def masked_text() -> Column:
    """``body`` with each span replaced by its kind in brackets; of overlapping spans the first is named, and all are covered."""
    kinds = [*PATTERNS, "id"]
    spans = ", ".join(f"transform({k}, s -> struct(s.start as start, s.end as end, '{k}' as kind))" for k in kinds)
    return F.expr(
        f"""if({' + '.join(f'size({k})' for k in kinds)} = 0, body, aggregate(array_sort(concat({spans})),
            struct(0 as at, '' as done),
            (a, s) -> struct(greatest(a.at, s.end) as at, if(s.start < a.at, a.done,
                concat(a.done, substring(body, a.at + 1, s.start - a.at), '[', s.kind, ']')) as done),
            a -> concat(a.done, substring(body, a.at + 1))))"""
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(corpus_table(spark, data_dir, "documents"))
    kinds = list(PATTERNS)
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(span_list(kinds), 256).alias("base_sha256"),
        span_list([*kinds, "id"]).alias("spans"),
    )
