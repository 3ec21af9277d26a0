"""Jobs over stored web pages: listing coordinates and cards, pagination
cut-offs, sales ranks, search results and product records.

HTML is parsed once per page kind and written as a compact table of
extracted texts; every job reads that table, so raw HTML never crosses a
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators import extraction as X
from shelfline.operators.dedupe import DEDUPE_KEYS, first_per_key
from shelfline.operators.history import field_shares
from shelfline.operators.ids import running_offsets
from shelfline.plans.matching import matched_requests
from shelfline.plans.materialize import materialized
from shelfline.session import fresh_dir
from shelfline.sources.sinks import append_lines, write_and_read, write_table
from shelfline.sources.tables import read_table

LISTING_KINDS = ["listing", "ranked"]
FULL_LISTING_PAGE = 40       # store L shows 40 items on every page but the last
MAX_LISTING_PAGE = 10000     # store B's listing crawler stops after this page


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_pages")


def _parsed(spark: SparkSession, base_dir: str, name: str, kinds: list[str], parse) -> DataFrame:
    def build(path: str) -> None:
        pages = _pages(spark, base_dir).where(F.col("kind").isin(kinds))
        write_table(parse(pages), f"{path}/parsed")

    folder = materialized(spark, f"parsed_{name}", base_dir, ("web_pages",), build)
    return spark.read.parquet(f"{folder}/parsed")


def parsed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir, "listings", LISTING_KINDS, X.parse_listing_pages)


def parsed_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir, "searches", ["search"], X.parse_search_pages)


def parsed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir, "products", ["product"], X.parse_product_pages)


# ------------------------------------------------------------------ listings

def key_listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(page_id, store, year, page) of every listing and best-seller page."""
    pages = _pages(spark, base_dir).where(F.col("kind").isin(LISTING_KINDS))
    year, page = X.listing_coordinates(F.col("url"), F.col("store"))
    return pages.select("page_id", "store", year.alias("year"), page.alias("page"))


def extract_listing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.listing_cards(parsed_listings(spark, base_dir))


def extract_ranked_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.ranked_cards(parsed_listings(spark, base_dir))


def extract_year_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.year_listing(parsed_listings(spark, base_dir))


def _page_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parsed_listings(spark, base_dir)
    year, page = X.listing_coordinates(F.col("url"), F.col("store"))
    return parsed.select("page_id", "store", "kind", year.alias("year"), page.alias("page"),
                         F.size("cards").alias("cards"), F.size("items").alias("items"), "no_products")


def trim_pagination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages a crawler visits before its stop conditions."""
    return X.trim_pages(_page_facts(spark, base_dir), FULL_LISTING_PAGE, MAX_LISTING_PAGE)


def _kept_with_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    kinds = _pages(spark, base_dir).select("page_id", "kind")
    return trim_pagination(spark, base_dir).join(kinds, "page_id")


def sales_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """1-based rank of every kept best-seller card across the whole snapshot,
    ordered by page number (missing numbers last), page_id and position.

    Cards are counted per page and the per-page counts get running offsets
    in three bounded steps: over the distinct page numbers (one row each, in buckets),
    over the pages sharing a number (bucketed by page_id, so a number held
    by very many pages is still split), and within each page by position."""
    kept = _kept_with_kind(spark, base_dir).where(F.col("kind") == "ranked").select("page_id", "page")
    cards = extract_ranked_cards(spark, base_dir).join(kept, "page_id")
    per_page = cards.groupBy("page_id", "page").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_num", F.coalesce(F.col("page").cast("long"), F.lit(1 << 40)))
    per_number = per_page.groupBy("_num").agg(F.sum("_n").alias("_total"))
    number_offsets = running_offsets(per_number, "_num", "_total", out_col="_number_offset").drop("_total")
    page_offsets = running_offsets(per_page, "page_id", "_n", ["_num"], "_page_offset").join(
        number_offsets, "_num").select("page_id", (F.col("_number_offset") + F.col("_page_offset")).alias("_offset"))
    within = Window.partitionBy("page_id").orderBy("pos")
    return cards.join(page_offsets, "page_id").select(
        "page_id", "pos", (F.col("_offset") + F.row_number().over(within)).cast("long").alias("rank"))


def _titles(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """The titles of the kept pages of one kind, with store B's publishers, without ranks."""
    kept = _kept_with_kind(spark, base_dir).where(F.col("kind") == kind)
    if kind == "ranked":
        return extract_ranked_cards(spark, base_dir).join(kept.where("store = 'B'"), "page_id")
    cards = extract_listing_cards(spark, base_dir).join(kept.where("store = 'B'"), "page_id")
    years = X.year_listing(parsed_listings(spark, base_dir)).select("page_id", "pos", "title", "year", "page").join(
        kept.select("page_id", "store", "kind"), "page_id")
    return cards.select(years.columns).unionByName(years).withColumn("publisher", F.lit(None).cast("string"))


def listing_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["page_id", "store", "kind", "year", "page", "pos", "rank", "title", "publisher"]
    listed = _titles(spark, base_dir, "listing").withColumn("rank", F.lit(None).cast("long"))
    ranked = _titles(spark, base_dir, "ranked").join(sales_rank(spark, base_dir), ["page_id", "pos"])
    return listed.select(*columns).unionByName(ranked.select(*columns))


def _csv_field(c) -> F.Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))


def listing_titles_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title lists from kept listing pages, with sales ranks; appends each
    feed's list-file lines and writes the titles-per-page counts."""
    out = out_dir or fresh_dir(spark, "title_lists")
    rows_path = f"{out}/titles"
    write_table(listing_titles(spark, base_dir), rows_path)
    rows = spark.read.parquet(rows_path)
    append_lines(rows.where(F.col("kind") == "listing").where(F.col("store") == "B").select(
        F.concat_ws(";", F.col("page").cast("string"), "title").alias("value")), f"{out}/b_titles")
    append_lines(rows.where(F.col("kind") == "ranked").select(
        F.concat_ws(";", *[_csv_field(F.col(c)) for c in ["page", "rank", "title", "publisher"]]).alias("value")),
        f"{out}/b_ranked")
    append_lines(rows.where(F.col("store") == "L").select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["year", "page", "title"]]).alias("value")),
        f"{out}/l_titles")
    write_table(_titles_per_page(spark, base_dir, rows), f"{out}/titles_per_page")
    return rows


def _titles_per_page(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("titles"))
    return key_listing_pages(spark, base_dir).join(counts, "page_id", "left").select(
        "page_id", "store", "year", "page", F.coalesce("titles", F.lit(0)).cast("long").alias("titles"))


def titles_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many titles each listing page gave; pages without any have 0."""
    titles = [_titles(spark, base_dir, kind).select("page_id") for kind in LISTING_KINDS]
    return _titles_per_page(spark, base_dir, titles[0].unionByName(titles[1]))


# ------------------------------------------------------------------ search and products

def extract_search_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.search_results(parsed_searches(spark, base_dir))


def split_spec_line(spark: SparkSession, base_dir: str) -> DataFrame:
    p = parsed_products(spark, base_dir).where((F.col("store") == "B") & F.col("b_spec").isNotNull())
    parts = X.split_spec(F.col("b_spec"))
    return p.select("page_id", F.col("b_spec").alias("spec"), *[parts[k].alias(k) for k in
                                                                 ["language", "pages", "edition", "code"]])


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def extract_product_b(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.product_b(parsed_products(spark, base_dir), _requests(spark, base_dir))


def extract_product_c(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.product_c(parsed_products(spark, base_dir))


def _l_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    m = matched_requests(spark, base_dir, F.col("store") == "L")
    return m.where(F.col("checked").isNotNull()).select("request_id", F.col("checked.price").alias("price"))


def extract_product_l(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.product_l(parsed_products(spark, base_dir), _requests(spark, base_dir), _l_matches(spark, base_dir))


B_RECORD_FIELDS = ["title", "author", "publisher", "price", "score", "reviews", "language", "pages", "edition",
                   "code", "category"]
INCOMPLETE = "retry record incomplete"


def _gate(store: str) -> F.Column:
    """Whether a retry record is complete enough to keep."""
    if store == "C":
        return (F.coalesce(F.col("title") != "", F.lit(False)) & F.coalesce(F.col("author") != "", F.lit(False)))
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in B_RECORD_FIELDS])


def gate_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject records extracted from retry pages (attempt 2);
    rejected pages go to a waste table."""
    retries = _requests(spark, base_dir).where(F.col("attempt") == 2).select("request_id")
    b = extract_product_b(spark, base_dir).join(retries, "request_id").select(
        "page_id", F.lit("B").alias("store"), _gate("B").alias("accepted"))
    c = extract_product_c(spark, base_dir).join(retries, "request_id").select(
        "page_id", F.lit("C").alias("store"), _gate("C").alias("accepted"))
    res = b.unionByName(c)
    out = out_dir or fresh_dir(spark, "waste")
    write_table(res.where(~F.col("accepted")).withColumn("reason", F.lit(INCOMPLETE)), f"{out}/waste")
    return res


PAGE_FACTS = ["page_id", "request_id", "page", "rank", "year"]  # columns that don't come from the page's markup


def extraction_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week by week, the share of each store's product pages on which each field is found.

    A field that suddenly is found less often points to a changed page layout."""
    pages = parsed_products(spark, base_dir).select("page_id", "store", "fetched_at")
    shares = []
    for store, extract in {"B": extract_product_b, "C": extract_product_c, "L": extract_product_l}.items():
        records = extract(spark, base_dir)
        fields = [name for name in records.columns if name not in PAGE_FACTS]
        shares.append(field_shares(pages.where(F.col("store") == store), records, fields))
    return reduce(DataFrame.unionByName, shares)


def matched_records(spark: SparkSession, base_dir: str, store: str, matched: DataFrame) -> DataFrame:
    """One store's raw records from product pages whose ``request_id`` is in
    ``matched``.  ``accepted`` is false for incomplete records of retries;
    store L has no such rule."""
    extract = {"B": extract_product_b, "C": extract_product_c, "L": extract_product_l}[store]
    records = extract(spark, base_dir).join(matched, "request_id", "left_semi")
    if store == "L":
        return records.withColumn("accepted", F.lit(True))
    retries = _requests(spark, base_dir).where("attempt = 2").select("request_id", F.lit(True).alias("_retry"))
    return records.join(retries, "request_id", "left").withColumn(
        "accepted", F.col("_retry").isNull() | _gate(store)).drop("_retry")


def product_extraction_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From stored search and product pages: match every request, extract one
    raw record per matched product page, gate retry records, reconcile retries,
    deduplicate each store's records and write records and waste.

    Returns one row per store: requests, matched, product_pages, records,
    unique_records and waste (failed requests plus rejected retry pages)."""
    from shelfline.operators.matching import outcomes, reconcile

    out = out_dir or fresh_dir(spark, "products")
    requests = _requests(spark, base_dir)
    outcome_rows = outcomes(matched_requests(spark, base_dir))
    write_table(outcome_rows, f"{out}/outcomes")
    outcome_rows = spark.read.parquet(f"{out}/outcomes")
    matched = outcome_rows.where("matched").select("request_id")
    for store in DEDUPE_KEYS:
        found = write_and_read(spark, matched_records(spark, base_dir, store, matched), f"{out}/extracted/{store}")
        write_table(found.where("accepted").drop("accepted"), f"{out}/records/{store}")
        write_table(found.where("not accepted").select("page_id", "request_id", F.lit(INCOMPLETE).alias("reason")),
                    f"{out}/rejected/{store}")
        kept = spark.read.parquet(f"{out}/records/{store}")
        write_table(first_per_key(kept, DEDUPE_KEYS[store], order="page_id"), f"{out}/unique/{store}")
    waste = reconcile(outcome_rows, requests).where(F.col("outcome") == "waste")
    write_table(waste.withColumn("reason", F.lit("retry found no match")), f"{out}/waste_requests")

    def per_store(kind: str, name: str) -> DataFrame:
        frames = [spark.read.parquet(f"{out}/{kind}/{s}").select(F.lit(s).alias("store")) for s in DEDUPE_KEYS]
        return reduce(lambda a, b: a.unionByName(b), frames).groupBy("store").agg(F.count(F.lit(1)).alias(name))

    pages = _pages(spark, base_dir).where(F.col("kind") == "product").groupBy("store").agg(
        F.count(F.lit(1)).alias("product_pages"))
    req_stats = outcome_rows.groupBy("store").agg(F.count(F.lit(1)).alias("requests"),
                                                  F.count_if("matched").alias("matched"))
    waste_counts = spark.read.parquet(f"{out}/waste_requests").groupBy("store").agg(
        F.count(F.lit(1)).alias("_waste"))
    stores = spark.createDataFrame([(s,) for s in DEDUPE_KEYS], "store string")
    summary = stores
    for part in [req_stats, pages, per_store("records", "records"), per_store("unique", "unique_records"),
                 per_store("rejected", "_rejected"), waste_counts]:
        summary = summary.join(part, "store", "left")
    zero = F.lit(0).cast("long")
    return summary.select(
        "store", *[F.coalesce(c, zero).alias(c) for c in ["requests", "matched", "product_pages", "records",
                                                          "unique_records"]],
        (F.coalesce("_waste", zero) + F.coalesce("_rejected", zero)).alias("waste"),
    ).orderBy("store")


