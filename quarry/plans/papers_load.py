"""Normalized paper records from raw JSON dumps and a JSON feed.

Raw inputs:

* ``paper_dumps(file_name, received_at, body)``: a whole JSON document, either
  an array of paper objects or an object holding ``papers`` (preferred) or
  ``results``;
* ``paper_feed(feed_seq, received_at, batch_id, payload)``: one JSON value per
  row.

JSON is parsed into Spark's VARIANT type, so fields of any shape can be
inspected without a fixed schema.  A field is *absent* when it is missing,
null, false, 0, an empty string or an empty container; alias fields fall
through to the next name only when absent.  Text is stripped of leading and
trailing Unicode white space after the alias is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.strings import split_strip_commas, split_whitespace, strip
from quarry.functions.text import with_top_keywords
from quarry.session import stored

RECORD_COLUMNS = (
    "source", "file_name", "position", "received_at",
    "arxiv_id", "title", "abstract", "authors", "categories", "published",
)
PAPER_COLUMNS = ("arxiv_id", "title", "authors", "published", "categories", "abstract", "keywords")
QUARANTINE_COLUMNS = ("source", "file_name", "position", "reason")
ID_ALIASES = ("arxiv_id", "id", "paper_id")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def truthy(v: Column, k: Column) -> Column:
    """Python truthiness of a JSON value ``v`` of kind ``k`` (missing counts as false)."""
    return (
        F.when(v.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "STRING", F.variant_get(v, "$", "string") != "")
        .when(k == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(k.startswith("ARRAY"), F.size(F.variant_get(v, "$", "array<variant>")) > 0)
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def as_text(v: Column, k: Column) -> Column:
    """Text of a JSON value: strings as they are, numbers in shortest form, booleans as True/False."""
    return (
        F.when(k == "STRING", F.variant_get(v, "$", "string"))
        .when(k == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .when(k.startswith("ARRAY") | k.startswith("OBJECT"), F.to_json(v))
        .otherwise(v.cast("string"))
    )


def _list_value(v: Column, k: Column, splitter) -> Column:
    return (
        F.when(k.startswith("ARRAY"), F.variant_get(v, "$", "array<string>"))
        .when(k == "STRING", splitter(F.variant_get(v, "$", "string")))
        .otherwise(F.array().cast("array<string>"))
    )


def raw_units(dumps: DataFrame, feed: DataFrame) -> DataFrame:
    """Every candidate record with its origin, before validation.

    Columns: source, file_name, position, received_at, v (the JSON value, null
    for a whole-dump fault) and fault (malformed, no_records or null).
    """
    d = dumps.select("file_name", "received_at", F.try_parse_json("body").alias("doc"))
    papers, results = _field(F.col("doc"), "papers"), _field(F.col("doc"), "results")
    k = _kind(F.col("doc"))
    elements = (
        F.when(k.startswith("ARRAY"), F.variant_get(F.col("doc"), "$", "array<variant>"))
        .when(k.startswith("OBJECT") & _kind(papers).startswith("ARRAY"), F.try_variant_get(papers, "$", "array<variant>"))
        .when(k.startswith("OBJECT") & _kind(results).startswith("ARRAY"), F.try_variant_get(results, "$", "array<variant>"))
    )
    d = d.withColumn("_elements", elements)
    dump_faults = d.where(F.col("_elements").isNull()).select(
        F.lit("dump").alias("source"),
        "file_name",
        F.lit(None).cast("bigint").alias("position"),
        "received_at",
        F.lit(None).cast("variant").alias("v"),
        F.when(F.col("doc").isNull(), "malformed").otherwise("no_records").alias("fault"),
    )
    dump_records = d.where(F.col("_elements").isNotNull()).select(
        "file_name", "received_at", F.posexplode("_elements").alias("position", "v")
    ).select(
        F.lit("dump").alias("source"),
        "file_name",
        F.col("position").cast("bigint"),
        "received_at",
        "v",
        F.lit(None).cast("string").alias("fault"),
    )
    f = feed.select(
        F.lit("feed").alias("source"),
        F.col("file_name") if "file_name" in feed.columns else F.lit(None).cast("string").alias("file_name"),
        F.col("feed_seq").cast("bigint").alias("position"),
        "received_at",
        F.try_parse_json("payload").alias("v"),
    )
    f = f.withColumn("fault", F.when(F.col("v").isNull(), "malformed"))
    return dump_faults.unionByName(dump_records).unionByName(f)


TEXT_FIELDS = ID_ALIASES + ("title", "abstract", "summary", "published")
LIST_FIELDS = ("authors", "categories")


def classify(units: DataFrame) -> DataFrame:
    """Normalize each unit and name why it yields no paper (``reason`` null when it does).

    Built in stages (fields, then their kinds, then truthiness and text) so
    every JSON field is extracted once per row.
    """
    base = ["source", "file_name", "position", "received_at", "fault"]
    fields = units.select(
        *base, F.schema_of_variant("v").alias("_kind"),
        *[_field(F.col("v"), n).alias(f"f_{n}") for n in TEXT_FIELDS + LIST_FIELDS],
    )
    kinds = fields.select(
        *base, "_kind",
        *[F.col(f"f_{n}") for n in TEXT_FIELDS + LIST_FIELDS],
        *[F.schema_of_variant(f"f_{n}").alias(f"k_{n}") for n in TEXT_FIELDS + LIST_FIELDS],
    )
    values = kinds.select(
        *base, "_kind",
        *[truthy(F.col(f"f_{n}"), F.col(f"k_{n}")).alias(f"t_{n}") for n in TEXT_FIELDS],
        *[as_text(F.col(f"f_{n}"), F.col(f"k_{n}")).alias(f"x_{n}") for n in TEXT_FIELDS],
        _list_value(F.col("f_authors"), F.col("k_authors"), split_strip_commas).alias("authors"),
        _list_value(F.col("f_categories"), F.col("k_categories"), split_whitespace).alias("categories"),
    )
    raw_id = F.lit(None).cast("string")
    for n in reversed(ID_ALIASES):
        raw_id = F.when(F.col(f"t_{n}"), F.col(f"x_{n}")).otherwise(raw_id)

    def text_or_empty(n):
        return F.when(F.col(f"t_{n}"), F.col(f"x_{n}")).otherwise(F.lit(""))

    abstract = F.when(F.col("t_abstract"), F.col("x_abstract")).when(F.col("t_summary"), F.col("x_summary")).otherwise("")
    picked = values.select(
        *base, "_kind", "authors", "categories",
        raw_id.alias("_raw_id"),
        text_or_empty("title").alias("_title"),
        abstract.alias("_abstract"),
        text_or_empty("published").alias("_published"),
    )
    stripped = picked.select(
        *base, "_kind", "authors", "categories", "_raw_id",
        strip(F.col("_raw_id")).alias("arxiv_id"),
        strip(F.col("_title")).alias("title"),
        strip(F.col("_abstract")).alias("abstract"),
        strip(F.col("_published")).alias("published"),
    )
    reason = F.coalesce(
        F.col("fault"),
        F.when(~F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False)), "not_object"),
        F.when(F.col("_raw_id").isNull(), "no_id"),
        F.when(F.col("published") == "", "no_published"),
    )
    return stripped.select(
        "source", "file_name", "position", "received_at", "arxiv_id", "title", "abstract",
        "authors", "categories", "published", reason.alias("reason"),
    )


def normalize_papers(dumps: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per valid paper record, from dumps and feed, not collapsed by id."""
    return classify(raw_units(dumps, feed)).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def paper_quarantine(dumps: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per raw unit that yields no paper, with the reason."""
    return classify(raw_units(dumps, feed)).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def arrival_order() -> Column:
    """Arrival order: received_at, then dump before feed, then file name and position."""
    return F.struct(
        F.col("received_at"),
        F.when(F.col("source") == "dump", 0).otherwise(1).alias("_src"),
        F.col("file_name"),
        F.col("position"),
    )


def with_keywords(df: DataFrame, k: int = 10) -> DataFrame:
    return with_top_keywords(df, "abstract", "keywords", k)


def load_papers(records: DataFrame, k: int = 10) -> DataFrame:
    """One paper per id: the fields of its last record in arrival order, keywords from that abstract.

    The newest record per id is chosen with a row-number limit that Spark
    applies before the shuffle as well, so many copies of one id collapse in
    the map tasks; keywords are then computed once per surviving paper.
    """
    w = Window.partitionBy("arxiv_id").orderBy(arrival_order().desc())
    latest = records.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return with_keywords(latest, k).select(*PAPER_COLUMNS)


def sort_key() -> Column:
    return F.concat(F.col("published"), F.lit("#"), F.col("arxiv_id"))


def category_index(papers: DataFrame) -> DataFrame:
    return papers.select(F.explode(F.array_distinct("categories")).alias("category"), "arxiv_id", sort_key().alias("sort_key"))


def author_index(papers: DataFrame) -> DataFrame:
    return papers.select(F.explode(F.array_distinct("authors")).alias("author"), "arxiv_id", sort_key().alias("sort_key"))


def keyword_index(papers: DataFrame) -> DataFrame:
    return papers.select(F.explode(F.array_distinct("keywords")).alias("keyword"), "arxiv_id", sort_key().alias("sort_key"))


def sorted_by_value(postings: DataFrame) -> DataFrame:
    """Postings in ranges of their first column, so one value is read without the rest; long postings are split."""
    value = postings.columns[0]
    return postings.repartitionByRange(value, "sort_key").sortWithinPartitions(value, "sort_key")


ITEM_KEYS = ("pk", "sk", "gsi1pk", "gsi1sk", "gsi2pk", "gsi2sk", "gsi3pk", "gsi3sk")
ITEM_COLUMNS = ITEM_KEYS + PAPER_COLUMNS


def _item_keys(papers: DataFrame, *carried) -> DataFrame:
    """``carried`` columns, place in its record and keys of every category, author, keyword and id item."""
    r = papers.withColumn("_sort", sort_key())
    pid = F.concat(F.lit("PAPER#"), F.col("arxiv_id"))
    null = F.lit(None).cast("string")

    def key(pk, sk, g1p=null, g1s=null, g2p=null, g2s=null, g3p=null, g3s=null):
        return F.struct(
            pk.alias("pk"), sk.alias("sk"), g1p.alias("gsi1pk"), g1s.alias("gsi1sk"),
            g2p.alias("gsi2pk"), g2s.alias("gsi2sk"), g3p.alias("gsi3pk"), g3s.alias("gsi3sk"),
        )

    cats = F.transform("categories", lambda c: key(F.concat(F.lit("CATEGORY#"), c), F.col("_sort")))
    auths = F.transform(
        "authors",
        lambda a: key(pid, F.concat(F.lit("AUTHOR#"), a), F.concat(F.lit("AUTHOR#"), a), F.col("_sort")),
    )
    kws = F.transform(
        "keywords",
        lambda w: key(pid, F.concat(F.lit("KEYWORD#"), w), null, null, null, null, F.concat(F.lit("KEYWORD#"), w), F.col("_sort")),
    )
    meta = F.array(key(pid, F.lit("META"), null, null, pid, F.lit("META")))
    exploded = r.select(*carried, F.posexplode(F.concat(cats, auths, kws, meta)).alias("_item_pos", "_k"))
    return exploded.select(*exploded.columns[:-1], "_k.*")


def denormalized_items(records: DataFrame, k: int = 10, with_order: bool = False) -> DataFrame:
    """Fan every record out to category, author, keyword and id items, each with the full paper.

    All four kinds come from one ``inline`` over an array of key structs built
    per record, so the records are scanned once.  ``with_order`` keeps the
    record's arrival order and the item's place in it.
    """
    order = [arrival_order().alias("_arrival")] if with_order else []
    items = _item_keys(with_keywords(records, k), *PAPER_COLUMNS, *order)
    return items.select(*ITEM_COLUMNS, *(["_arrival", "_item_pos"] if with_order else []))


def denormalization_stats(records: DataFrame, k: int = 10) -> DataFrame:
    """Papers, items and per-paper means per item kind, over every valid record.

    One aggregate of list sizes; nothing is exploded.  Ratios are null when
    there are no papers.
    """
    r = with_keywords(records, k)
    agg = r.agg(
        F.count(F.lit(1)).alias("papers"),
        F.coalesce(F.sum(F.size("categories")), F.lit(0)).cast("bigint").alias("category_items"),
        F.coalesce(F.sum(F.size("authors")), F.lit(0)).cast("bigint").alias("author_items"),
        F.coalesce(F.sum(F.size("keywords")), F.lit(0)).cast("bigint").alias("keyword_items"),
    )
    items = F.col("category_items") + F.col("author_items") + F.col("keyword_items") + F.col("papers")

    def ratio(c):
        return F.try_divide(c.cast("double"), F.col("papers"))

    return agg.select(
        "papers",
        items.alias("items"),
        "category_items",
        "author_items",
        "keyword_items",
        F.col("papers").alias("id_items"),
        ratio(items).alias("items_per_paper"),
        ratio(F.col("category_items")).alias("category_per_paper"),
        ratio(F.col("author_items")).alias("author_per_paper"),
        ratio(F.col("keyword_items")).alias("keyword_per_paper"),
    )


def last_items(records: DataFrame, k: int = 10) -> DataFrame:
    """The last item written with each (pk, sk), by record arrival and item position.

    Items are compared by their keys alone.  Those that stay then get the paper
    of their record, so that no paper is shuffled once for each of its items.
    """
    papers = stored(with_keywords(records, k).withColumn("_record", F.monotonically_increasing_id()), "records-of-items")
    w = Window.partitionBy("pk", "sk").orderBy(F.col("_arrival").desc(), F.col("_item_pos").desc())
    items = _item_keys(papers, "_record", arrival_order().alias("_arrival")).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return items.select("_record", *ITEM_KEYS).join(papers.select("_record", *PAPER_COLUMNS), "_record").select(*ITEM_COLUMNS)


def stale_items(items: DataFrame, papers: DataFrame, k: int = 10) -> DataFrame:
    """Items of loaded papers that their current record doesn't give: copies left by older versions.

    Items of papers that aren't loaded are not stale.
    """
    current = denormalized_items(papers, k).select("arxiv_id", "pk", "sk")
    of_loaded = items.join(papers.select("arxiv_id"), "arxiv_id", "left_semi")
    return of_loaded.join(current, ["arxiv_id", "pk", "sk"], "left_anti").select("pk", "sk", "arxiv_id", "published")


def paper_reload_history(records: DataFrame) -> DataFrame:
    """Ids with two or more records: counts, first and last published, and whether anything changed."""
    fields = F.struct("title", "abstract", "authors", "categories", "published")
    g = records.groupBy("arxiv_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("published").alias("distinct_published"),
        F.min_by("published", arrival_order()).alias("first_published"),
        F.max_by("published", arrival_order()).alias("last_published"),
        F.count_distinct(fields).alias("_variants"),
    )
    return g.where(F.col("records") >= 2).select(
        "arxiv_id", "records", "distinct_published", "first_published", "last_published",
        (F.col("_variants") > 1).alias("changed"),
    )
