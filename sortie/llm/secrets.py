"""Secret scan: credential patterns, with corpus-wide ownership telling live ones from examples.

Three kinds of span are always reported: ``assign`` (a password, secret, token or API key given
a value), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings). A fourth
kind, ``opaque``, is any long mixed string; alone it is too noisy, so the corpus decides. Every
candidate value is hashed and counted by distinct repositories and owners. A value that many
owners carry is a copied example; one that few owners carry looks live. Opaque spans are
reported only where their value looks live.

Positions are code points, ends exclusive. Defined results for odd input: a null or empty text
has no spans; a row without an owner counts by its repository, and one without either as one more
unnamed owner; repeated rows, and rows without an id, each get their own row with their spans. Other columns of the input are not carried.

Everything is a built-in Spark function. Candidates are grouped before they are shuffled, so a
value copied into a third of all documents costs one row per repository, owner and task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.runtime import reliable_checkpoint

KINDS = ("assign", "access", "hex", "opaque")
BASE_KINDS = 3

#: How a span of each kind starts, goes on and what it must be to count. Java's regular expressions.
PATTERNS = {
    "assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{32,}",
}
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_VALUE = 6

#: A value in the hands of at most so many owners looks live.
MAX_OWNERS = 2


def _running(values: Column, combine: Callable[[Column, Column], Column], ahead: bool = False) -> Column:
    """Every value of an array combined with all before it, or with all after it if ``ahead``.

    Each pass doubles how far a value has seen, so the time grows with n log n. ``values`` is
    used more than once, so it should be a lambda's variable. Missing values count for nothing.
    """
    reach = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda far: far < F.size(values))
    other = lambda seen, i, far: F.get(seen, i + far if ahead else i - far)
    return F.aggregate(reach, values, lambda seen, far: F.transform(seen, lambda x, i: F.coalesce(combine(x, other(seen, i, far)), x, other(seen, i, far))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(kind: str) -> Column:
    """Array of (start, kind number, end, value) of a kind's matches in ``text``.

    The matches and the gaps between them alternate, so running lengths give positions.
    """
    pattern = PATTERNS[kind]
    pieces = F.arrays_zip(F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))

    def span(x: Column, end: Column) -> Column:
        return F.struct((end - F.length(x["1"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["1"].alias("value"))

    def place(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda x: F.length(x["0"]) + F.coalesce(F.length(x["1"]), F.lit(0)))
        return F.zip_with(pieces, _with(sizes, lambda s: _running(s, lambda a, b: a + b)), span)

    found = F.filter(_with(pieces, place), lambda x: x["value"].isNotNull())
    return F.when(F.col("text").rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def _apart(base: str, opaque: str) -> Column:
    """The opaque spans that overlap no base span: no earlier one reaches them, and the next begins after them."""

    def choose(spans: Column) -> Column:
        ends = F.transform(spans, lambda x: F.when(x["kind"] < BASE_KINDS, x["end"]))
        starts = F.transform(spans, lambda x: F.when(x["kind"] < BASE_KINDS, x["start"]))
        reached = _with(ends, lambda e: _running(e, F.greatest))
        following = _with(starts, lambda s: _running(s, F.least, ahead=True))

        def free(x: Column, before: Column, after: Column) -> Column:
            return (x["kind"] >= BASE_KINDS) & F.coalesce(before <= x["start"], F.lit(True)) & F.coalesce(after >= x["end"], F.lit(True))

        return _with(reached, lambda r: _with(following, lambda f: F.filter(spans, lambda x, i: free(x, F.get(r, i), F.get(f, i)))))

    return F.when((F.size(base) > 0) & (F.size(opaque) > 0), _with(F.array_sort(F.concat(base, opaque)), choose)).otherwise(F.col(opaque))


def _joined(spans: str) -> Column:
    """``kind:start:end`` of an array of spans by start, then kind, comma-joined."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform(array_sort({spans}), x -> concat({names}[x.kind], ':', x.start, ':', x.end)), ',')")


def _value(span: str) -> Column:
    """The secret itself: what an assignment assigns, without its name and quotes."""
    return F.regexp_replace(f"{span}.value", ASSIGNED, "")


def find_candidates(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str) -> DataFrame:
    """One row per candidate span: id, a hash of its text, repository, owner and the span ``x``."""
    found = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
        F.coalesce(F.col(owner_col).cast("string"), F.concat(F.lit("\0"), F.col(repo_col).cast("string")), F.lit("")).alias("owner"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).select("id", "repo", "owner", F.xxhash64("text").alias("text_hash"), *[_found(k).alias(k) for k in KINDS])
    valued = F.filter("assign", lambda x: F.length(F.regexp_replace(x["value"], ASSIGNED, "")) >= LEAST_VALUE)
    spans = found.withColumn("assign", valued).select("id", "repo", "owner", "text_hash", F.concat("assign", "access", "hex").alias("base"), "opaque")
    # An outer explode, because Spark would search every text again to drop the empty ones first.
    return spans.select("id", "repo", "owner", "text_hash", F.explode_outer(F.concat("base", _apart("base", "opaque"))).alias("x")).where("x is not null")


def value_owners(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate value, by its hash."""
    each = found.select(F.xxhash64(_value("x")).alias("value_hash"), "repo", "owner")
    return each.distinct().groupBy("value_hash").agg(F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))


def secret_spans(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str, max_owners: int) -> DataFrame:
    """(id, text_hash, base, spans, n_live) of the documents that have candidates."""
    found = reliable_checkpoint(find_candidates(docs, id_col, text_col, repo_col, owner_col))
    spans = found.select("id", "text_hash", "x").distinct()
    live = F.col("owners") <= max_owners
    return spans.withColumn("value_hash", F.xxhash64(_value("x"))).join(value_owners(found), "value_hash").groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("x.kind") < BASE_KINDS, F.col("x")))).alias("base"),
        F.array_sort(F.collect_list(F.when((F.col("x.kind") < BASE_KINDS) | live, F.col("x")))).alias("spans"),
        F.count_if(live).alias("n_live"))


def _judged_rows(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str, max_owners: int, carried: list[str]) -> DataFrame:
    """The ``carried`` columns as ``row``, the ``text``, and what :func:`secret_spans` finds in it."""
    judged = secret_spans(docs, id_col, text_col, repo_col, owner_col, max_owners).withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    rows = docs.select(F.struct(*carried).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"))
    return rows.join(judged, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per document: counts of the base spans, all spans, and how many values look live."""
    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))), F.lit(0)).cast("long").alias(f"n_{kind}")
    return _judged_rows(docs, id_col, text_col, repo_col, owner_col, max_owners, [id_col]).select(
        F.col("id").alias(id_col), *[count(k) for k in KINDS[:BASE_KINDS]], F.sha2(F.coalesce(_joined("base"), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined("spans"), F.lit("")).alias("spans"), F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source", owner_col: str = "source",
                   max_owners: int = MAX_OWNERS) -> DataFrame:
    """The same rows and columns, with every span replaced by its kind in square brackets."""
    text = F.col("text")
    # Four bytes a code point, so that cutting out a piece takes no longer far into the text.
    wide = lambda t: F.encode(t, "UTF-32")
    cut = lambda t, start, end: F.decode(F.substring(t, start * 4 + 1, (end - start) * 4), "UTF-32")
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def hide(t: Column, reached: Column) -> Column:
        """Every span gives the text since those before it and its kind's name, or nothing if it overlaps them."""

        def piece(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(x["start"] >= before, F.concat(cut(t, before, x["start"]), F.element_at(names, x["kind"] + 1))).otherwise("")

        return F.concat(F.array_join(F.transform("spans", piece), ""), cut(t, F.array_max(reached), F.length(text)))

    ends = F.transform("spans", lambda x: x["end"])
    hidden = _with(wide(text), lambda t: _with(ends, lambda e: _with(_running(e, F.greatest), lambda reached: hide(t, reached))))
    clean = F.when(F.size("spans") > 0, hidden).otherwise(text)
    others = [c for c in docs.columns if c != text_col]
    return _judged_rows(docs, id_col, text_col, repo_col, owner_col, max_owners, others).select(
        *[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; a document's source stands for its repository and owner."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
