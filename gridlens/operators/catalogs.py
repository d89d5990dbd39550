"""Resource catalogues from landed JSON documents, and their use as dimensions.

Each catalogue is built for every day that has a document, so one job yields the
whole daily history; a report then joins each fact to the newest snapshot at or
before its own day (never a later one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType)

from gridlens.sources.feeds import daily_documents, document_by_url, read_keyed_json

QUEUE_SCHEMA = StructType([
    StructField("atlas_site", StringType()), StructField("cloud", StringType()),
    StructField("tier_level", LongType()), StructField("transferringlimit", LongType()),
    StructField("status", StringType()), StructField("state", StringType()),
    StructField("resource_type", StringType()), StructField("nodes", LongType()),
    StructField("corepower", DoubleType()), StructField("corecount", DoubleType()),
    StructField("region", StringType()),
    StructField("astorages", MapType(StringType(), ArrayType(StringType()))),
])

ARCH_SCHEMA = StructType([StructField("architectures", ArrayType(StructType([
    StructField("arch", ArrayType(StringType())), StructField("instr", ArrayType(StringType())),
    StructField("type", StringType())])))])

# Coordinates stay text so that the position keeps the document's own number form;
# endpoints stay raw JSON because a site lists them as an array or as an object.
SITE_SCHEMA = StructType([
    StructField("latitude", StringType()), StructField("longitude", StringType()),
    StructField("tier_level", LongType()), StructField("rc_tier_level", LongType()),
    StructField("cloud", StringType()), StructField("grid_flavour", StringType()),
    StructField("state", StringType()), StructField("corepower", DoubleType()),
    StructField("ddmendpoints", StringType()),
])

CAPACITY_SCHEMA = StructType([
    StructField("cores", LongType()), StructField("cpu_capacity", DoubleType()),
    StructField("slots", LongType()), StructField("coreenergy", DoubleType()),
    StructField("corepower", DoubleType()),
])

DISTANCE_SCHEMA = StructType([StructField("closeness", StructType([
    StructField("latest", DoubleType())]))])

# Storage document keys and the measure names they become (lower snake case).
STORAGE_MEASURES = (
    ("Avg tombstone", "avg_tombstone"), ("Min space", "min_space"),
    ("Free(storage)", "free_storage"), ("Primary diff", "primary_diff"),
    ("Quota(other)", "quota_other"), ("Total(storage)", "total_storage"),
    ("Used(dark)", "used_dark"), ("Used(other)", "used_other"), ("Used(rucio)", "used_rucio"),
    ("Difference", "difference"), ("Persistent", "persistent"), ("Temporary", "temporary"),
    ("Unlocked", "unlocked"),
)

# Endpoint name markers of the data disks a queue reads from.
DATA_ENDPOINT_MARKERS = ("DATADISK", "VP_DISK")


def queue_catalog(docs: DataFrame, with_rse: bool = True) -> DataFrame:
    """Daily queue attributes, one row per day, queue and data endpoint.

    A missing or zero transfer limit becomes 2000 and a missing or empty region
    ``unknown``; numeric NULLs become 0. With ``with_rse`` each distinct endpoint of
    the queue's storage lists whose name holds a data-disk marker gives a row, and a
    queue without one gets ``rse = 'no rse'``.
    """
    q = read_keyed_json(daily_documents(docs, "queues"), QUEUE_SCHEMA, "queue")
    v = F.col("value")
    out = q.select(
        "datetime", "queue",
        v.atlas_site.alias("site"), v.cloud.alias("cloud"),
        F.coalesce(v.tier_level, F.lit(0)).alias("tier_level"),
        F.when(F.coalesce(v.transferringlimit, F.lit(0)) == 0, F.lit(2000))
        .otherwise(v.transferringlimit).alias("transferring_limit"),
        v.status.alias("status"), v.state.alias("state"), v.resource_type.alias("resource_type"),
        F.coalesce(v.nodes, F.lit(0)).alias("nodes"),
        F.coalesce(v.corepower, F.lit(0.0)).alias("corepower"),
        F.coalesce(v.corecount, F.lit(0.0)).alias("corecount"),
        F.when(F.coalesce(v.region, F.lit("")) == "", F.lit("unknown"))
        .otherwise(v.region).alias("region"),
        v.astorages.alias("astorages"),
    )
    if not with_rse:
        return out.drop("astorages")
    endpoints = F.array_distinct(F.filter(
        F.flatten(F.filter(F.map_values(F.coalesce("astorages", F.create_map().cast(
            MapType(StringType(), ArrayType(StringType()))))), lambda rses: rses.isNotNull())),
        lambda x: x.contains(DATA_ENDPOINT_MARKERS[0]) | x.contains(DATA_ENDPOINT_MARKERS[1])))
    endpoints = F.filter(endpoints, lambda x: x.isNotNull())
    return (
        out.withColumn("rse", F.explode(
            F.when(F.size(endpoints) > 0, endpoints).otherwise(F.array(F.lit("no rse")))))
        .drop("astorages")
    )


def queue_architectures(docs: DataFrame) -> DataFrame:
    """Per day and queue: first architecture, instruction set and type, else ``unknown``."""
    a = read_keyed_json(daily_documents(docs, "architectures"), ARCH_SCHEMA, "queue")
    first = F.get(F.col("value.architectures"), 0)

    def known(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit("")) == "", F.lit("unknown")).otherwise(c)

    return a.select(
        "datetime", "queue",
        known(F.get(first.arch, 0)).alias("arch"),
        known(F.get(first.instr, 0)).alias("instr"),
        known(first.type).alias("type"),
    )


def site_catalog(docs: DataFrame) -> DataFrame:
    """Per day and site: position, tier and cloud, with the capacity figures of the day."""
    s = read_keyed_json(daily_documents(docs, "sites"), SITE_SCHEMA, "site")
    c = read_keyed_json(daily_documents(docs, "site_capacity"), CAPACITY_SCHEMA, "site")
    sites = s.select("datetime", "site",
                     F.col("value.latitude").try_cast("double").alias("latitude"),
                     F.col("value.longitude").try_cast("double").alias("longitude"),
                     F.col("value.tier_level").alias("tier_level"), F.col("value.cloud").alias("cloud"))
    cap = c.select("datetime", "site", *[F.col(f"value.{k}").alias(k) for k in
                                         ("cores", "cpu_capacity", "slots", "coreenergy", "corepower")])
    return sites.join(cap, ["datetime", "site"], "left")


def _endpoint_list(raw: Column) -> Column:
    """Endpoint names from a JSON array of names or an object keyed by name."""
    as_list = F.from_json(raw, ArrayType(StringType()))
    as_obj = F.map_keys(F.from_json(raw, MapType(StringType(), StringType())))
    return F.when(F.ltrim(raw).startswith("["), as_list).otherwise(as_obj)


def endpoint_sites(docs: DataFrame) -> DataFrame:
    """Per day and storage endpoint: the smallest site name listing it, with its attributes."""
    s = read_keyed_json(daily_documents(docs, "sites"), SITE_SCHEMA, "site")
    v = F.col("value")
    rows = s.select(
        "datetime", "site",
        F.explode(_endpoint_list(v.ddmendpoints)).alias("rse"),
        F.named_struct(
            F.lit("site"), F.col("site"), F.lit("cloud"), v.cloud,
            F.lit("grid_flavour"), v.grid_flavour, F.lit("state"), v.state,
            F.lit("position"), F.concat_ws(",", v.latitude, v.longitude),
            F.lit("corepower"), v.corepower,
            F.lit("tier"), F.when(F.coalesce(v.rc_tier_level, F.lit(0)) != 0, v.rc_tier_level)
            .otherwise(v.tier_level),
        ).alias("attrs"),
    ).filter(F.col("rse").isNotNull())
    first = rows.groupBy("datetime", "rse").agg(F.min_by("attrs", "site").alias("a"))
    return first.select("datetime", "rse", "a.site", "a.cloud", "a.grid_flavour", "a.state",
                        "a.position", "a.corepower", "a.tier")


def storage_snapshot(docs: DataFrame) -> DataFrame:
    """Per day and endpoint: storage measures as numbers (unparsable text gives NULL)."""
    st = read_keyed_json(daily_documents(docs, "storage"), MapType(StringType(), StringType()), "rse")
    return st.select(
        "datetime", "rse",
        *[F.col("value").getItem(k).try_cast("double").alias(n) for k, n in STORAGE_MEASURES],
        F.col("value").getItem("Storage Timestamp").alias("storage_timestamp"),
    )


def site_distances(docs: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Directed site-to-site closeness per day; optionally with both ends' attributes.

    Keys ``src:dst`` split at the first ``:``; entries without a closeness drop out.
    With ``sites`` (a :func:`site_catalog`), both ends must be known that day.
    """
    d = read_keyed_json(daily_documents(docs, "distances"), DISTANCE_SCHEMA, "key")
    edges = d.select(
        "datetime",
        F.substring_index("key", ":", 1).alias("src"),
        F.regexp_extract("key", r"^[^:]*:(.*)$", 1).alias("dest"),
        F.col("value.closeness.latest").alias("closeness"),
    ).filter(F.col("closeness").isNotNull())
    if sites is None:
        return edges
    attrs = ("latitude", "longitude", "cloud", "tier_level")
    src = sites.select("datetime", F.col("site").alias("src"),
                       *[F.col(a).alias(f"src_{a.replace('_level', '')}") for a in attrs])
    dst = sites.select("datetime", F.col("site").alias("dest"),
                       *[F.col(a).alias(f"dest_{a.replace('_level', '')}") for a in attrs])
    return edges.join(src, ["datetime", "src"]).join(dst, ["datetime", "dest"])


PAPERS_SCHEMA = StructType([StructField("hits", StructType([StructField("hits", ArrayType(StructType([
    StructField("metadata", StructType([StructField("publication_info", ArrayType(StructType([
        StructField("conference_record", StructType([StructField("$ref", StringType())]))])))]))])))]))])

CONFERENCE_SCHEMA = StructType([StructField("metadata", StructType([
    StructField("series", ArrayType(StructType([StructField("name", StringType()),
                                                StructField("number", LongType())]))),
    StructField("titles", ArrayType(StructType([StructField("title", StringType())]))),
    StructField("acronyms", ArrayType(StringType())),
    StructField("opening_date", StringType()), StructField("closing_date", StringType()),
]))])


def conference_papers(docs: DataFrame) -> DataFrame:
    """Papers per conference, by each paper's first publication entry, with details.

    Every landed page of papers counts, so a repeated page counts again. Details come
    from the newest document of the conference's url; missing text is empty.
    """
    papers = docs.filter(F.col("feed") == "papers").select(
        F.explode(F.from_json("body", PAPERS_SCHEMA).hits.hits).alias("paper"))
    refs = papers.select(
        F.get(F.col("paper.metadata.publication_info"), 0).conference_record["$ref"].alias("url")
    ).filter(F.col("url").isNotNull())
    counts = refs.groupBy("url").agg(F.count(F.lit(1)).alias("n_papers"))
    conf = document_by_url(docs, "conference").select(
        "url", F.from_json("body", CONFERENCE_SCHEMA).metadata.alias("m"))
    details = conf.select(
        "url",
        F.get(F.col("m.series"), 0)["name"].alias("series"),
        F.get(F.col("m.series"), 0)["number"].alias("number"),
        F.get(F.col("m.titles"), 0)["title"].alias("title"),
        F.get(F.col("m.acronyms"), 0).alias("acronym"),
        F.col("m.opening_date").alias("opening_date"),
        F.col("m.closing_date").alias("closing_date"),
    )
    out = counts.join(details, "url", "left")
    text = ("series", "title", "acronym", "opening_date", "closing_date")
    return out.select("url", "n_papers", F.coalesce("series", F.lit("")).alias("series"),
                      "number", *[F.coalesce(c, F.lit("")).alias(c) for c in text[1:]])


def daily_asof(dim: DataFrame, key: str, until) -> DataFrame:
    """Expand dated snapshots into one row per key and day, up to ``until`` (a date).

    A snapshot of day ``d`` stands for every day from ``d`` to the day before the
    key's next snapshot, so each day sees the newest snapshot at or before it and
    never a later one. The result grows with keys x days, not with the facts joined
    to it. The window is partitioned by key over one row per snapshot.
    """
    w = Window.partitionBy(key).orderBy("datetime")
    nxt = F.lead("datetime").over(w)
    last_day = F.date_sub(F.coalesce(nxt, F.date_add(F.lit(until).cast("date"), 1)), 1)
    return (dim.withColumn("_last", last_day)
            .filter(F.col("_last") >= F.col("datetime"))
            .withColumn("day", F.explode(F.sequence("datetime", "_last")))
            .drop("_last", "datetime"))


def enrich_queues(facts: DataFrame, catalog: DataFrame, time_col: str, until,
                  queue_col: str = "computingsite", architectures: DataFrame | None = None,
                  how: str = "left") -> DataFrame:
    """Attach queue attributes from the newest catalogue snapshot up to each fact's day.

    ``catalog`` is :func:`queue_catalog` (per-endpoint repeats are removed here); its
    ``resource_type`` becomes ``cric_resource_type``. With ``architectures``
    (:func:`queue_architectures`) the architecture columns are added the same way.
    ``until`` is the last day the facts can have. Facts of queues absent from the
    catalogue keep NULL attributes (``how='inner'`` drops them instead). A catalogue
    attribute whose name the facts already use is added as ``queue_<name>``. The
    dimension is small (queues x days); adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    cat = catalog.drop("rse").dropDuplicates(["datetime", "queue"]).withColumnRenamed(
        "resource_type", "cric_resource_type")
    dims = daily_asof(cat, "queue", until)
    if architectures is not None:
        dims = dims.join(daily_asof(architectures, "queue", until), ["queue", "day"], "left")
    dims = dims.withColumnRenamed("queue", "_q").withColumnRenamed("day", "_dday")
    # an attribute the facts already carry keeps both, the queue's prefixed
    dims = dims.withColumnsRenamed({c: f"queue_{c}" for c in dims.columns if c in facts.columns})
    facts = facts.withColumn("_day", F.to_date(time_col))
    out = facts.join(dims, (F.col(queue_col) == F.col("_q")) & (F.col("_day") == F.col("_dday")), how)
    return out.drop("_q", "_day", "_dday")
