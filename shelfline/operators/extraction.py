"""Extraction of listing cards, search results and product records from
stored pages.

Each page kind is read with one ``select_html`` pass that returns the raw
element texts and attributes; the store rules (display titles, price
assembly, labelled attributes, specification lines) are Spark expressions
over those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.html import Attr, Each, Exists, Text, Texts, TextWithout, select_html
from shelfline.functions.text import strip_ws
from shelfline.sources.feeds import int_value

SPEC_SEPARATOR = "･"  # U+FF65, separates the parts of store B specification lines

# Store C attribute labels, in output column order.
C_ATTRIBUTE_LABELS = {
    "language": "Limba:",
    "publish_date": "Data publicarii:",
    "publisher": "Editura:",
    "pages": "Nr. pagini:",
    "translator": "Traducatori:",
    "edition": "Tip coperta:",
}
# Store L details labels, in matching order, with the raw column each fills.
L_DETAIL_LABELS = {
    "Categoria:": "categories",
    "Autor:": "author",
    "Editura:": "publisher",
    "Editie:": "cover_type",
    "An aparitie:": "publication_year",
    "Nr. pagini:": "num_pages",
    "Format:": "format",
    "Cod:": "code",
}

LISTING_SPEC = {
    "cards": Each("div.card", {
        "author": Text("span.card-author"),
        "name": Text("a.card-title"),
        "heading": Text("h3.card-heading"),
        "publisher": Text("span.card-publisher"),
    }),
    "items": Each("li.product-item", {"title": Text("h2.product-name")}),
    "no_products": Exists("div.no-products"),
}

SEARCH_SPEC = {
    "results": Each("div.result", {
        "title": Text("a.result-title"),
        "href": Attr("a.result-title", "href"),
        "price": Attr("a.result-title", "data-price"),
        "publisher": Text("span.result-publisher"),
    }),
}

PRODUCT_SPEC = {
    "h1": Text("h1.title"),
    # store B
    "b_author": Text("a.author"),
    "b_publisher": Text("div.publisher"),
    "b_price": Text("span.price"),
    "b_price_block": Text("div.price-block"),
    "b_stars": Attr("div.rating", "data-stars"),
    "b_favcount": Attr("div.rating", "data-favcount"),
    "b_crumbs": Texts("ul.crumbs li.crumb"),
    "b_spec": Text("div.spec"),
    # store C
    "c_author": Text("a[href*=/autor/]"),
    "c_score": Text("div.rating span.score"),
    "c_votes": Text("div.rating span.votes"),
    # The price element's own text already spells whole part and fraction;
    # the fraction is also repeated in a <sup>, which is not part of it.
    "c_price": TextWithout("div.price", "sup.fraction"),
    "c_fraction": Text("div.price sup.fraction"),
    "c_cats": Texts("a.cat"),
    "c_attrs": Each("div.attr", {"label": Text("span.label"), "value": Text("span.value")}),
    # store L
    "l_rating": Text("div.rating-text"),
    "l_has_details": Exists("ul.details"),
    "l_details": Texts("ul.details li"),
}


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    return select_html(pages, LISTING_SPEC, ["page_id", "store", "kind", "url"])


def parse_search_pages(pages: DataFrame) -> DataFrame:
    return select_html(pages, SEARCH_SPEC, ["page_id", "store", "request_id"])


def parse_product_pages(pages: DataFrame) -> DataFrame:
    return select_html(pages, PRODUCT_SPEC, ["page_id", "store", "request_id", "fetched_at"])


def nonempty(c: Column) -> Column:
    return F.when(c != "", c)


# ------------------------------------------------------------------ listings

def listing_coordinates(url: Column, store: Column) -> tuple[Column, Column]:
    """(year, page) read back from a listing address."""
    def param(k):
        return F.try_parse_url(url, F.lit("QUERY"), F.lit(k))
    year = F.when(store == "L", int_value(F.right(param("fsv_77563"), F.lit(4))))
    page = F.when(store == "L", int_value(param("iv.pg"))).otherwise(int_value(param("page")))
    return year, page


def trim_pages(facts: DataFrame, full_page: int = 40, max_page: int = 10000) -> DataFrame:
    """Pages kept by the crawlers' stop rules.

    ``facts``: page_id, store, kind, year, page, cards, items, no_products.
    Store L, per year: pages up to and including the first with fewer than
    ``full_page`` items, that page dropped if it says "no products"; before
    2000 only page 1.  Store B listing: pages up to ``max_page``.  Store B
    best-sellers: pages before the first page without cards.  Pages are
    ordered by page, then page_id; pages without a number are dropped.

    Stops are found by aggregation (the first short or empty page of each
    group), not by a window, so no group of pages has to sit in one task."""
    facts = facts.where(F.col("page").isNotNull())
    order = F.struct("page", "page_id")

    l_pages = facts.where((F.col("store") == "L") & (F.col("kind") == "listing"))
    first_short = l_pages.where(F.col("items") < full_page).groupBy(F.col("year").alias("_year")).agg(
        F.min(F.struct("page", "page_id", "no_products")).alias("_stop"))
    l_join = l_pages.join(first_short, l_pages["year"].eqNullSafe(first_short["_year"]), "left")
    stop = F.struct(F.col("_stop.page"), F.col("_stop.page_id"))
    l_keep = (
        (F.col("_stop").isNull() | (order < stop) | ((order == stop) & ~F.col("_stop.no_products")))
        & (F.coalesce(F.col("year") >= 2000, F.lit(True)) | (F.col("page") == 1))
    )
    l_kept = l_join.where(l_keep)

    b_listing = facts.where((F.col("store") == "B") & (F.col("kind") == "listing") & (F.col("page") <= max_page))

    ranked = facts.where((F.col("store") == "B") & (F.col("kind") == "ranked"))
    first_empty = ranked.where(F.col("cards") == 0).agg(F.min(order).alias("_stop"), F.lit(1).alias("_k"))
    r_kept = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(first_empty), "_k", "left").where(
        F.col("_stop").isNull() | (order < F.col("_stop")))

    cols = ["page_id", "store", "year", "page"]
    return l_kept.select(*cols).unionByName(b_listing.select(*cols)).unionByName(r_kept.select(*cols))


def display_title(author: Column, name: Column) -> Column:
    """'author: name', or just the name when there is no author."""
    return F.when(nonempty(author).isNull(), name).otherwise(F.concat_ws(": ", author, name))


def listing_cards(parsed: DataFrame) -> DataFrame:
    """Store B listing cards with a title link: (page_id, pos, title)."""
    cards = parsed.where((F.col("store") == "B") & (F.col("kind") == "listing")).select(
        "page_id", F.posexplode("cards").alias("pos", "c"))
    return cards.where(nonempty(F.col("c.name")).isNotNull()).select(
        "page_id", (F.col("pos") + 1).alias("pos"), display_title(F.col("c.author"), F.col("c.name")).alias("title"))


def ranked_cards(parsed: DataFrame) -> DataFrame:
    """Best-seller cards with a name: (page_id, pos, title, publisher)."""
    cards = parsed.where(F.col("kind") == "ranked").select("page_id", F.posexplode("cards").alias("pos", "c"))
    name = F.coalesce(nonempty(F.col("c.name")), nonempty(F.col("c.heading")))
    return cards.withColumn("_name", name).where(F.col("_name").isNotNull()).select(
        "page_id", (F.col("pos") + 1).alias("pos"), display_title(F.col("c.author"), F.col("_name")).alias("title"),
        nonempty(F.col("c.publisher")).alias("publisher"))


def year_listing(parsed: DataFrame) -> DataFrame:
    """Store L listing items with a name: (page_id, year, page, pos, title, items, no_products)."""
    pages = parsed.where((F.col("store") == "L") & (F.col("kind") == "listing"))
    year, page = listing_coordinates(F.col("url"), F.col("store"))
    rows = pages.select("page_id", year.alias("year"), page.alias("page"), F.size("items").alias("items"),
                        "no_products", F.posexplode("items").alias("pos", "i"))
    return rows.where(F.col("i.title").isNotNull()).select(
        "page_id", "year", "page", (F.col("pos") + 1).alias("pos"), F.col("i.title").alias("title"),
        "items", "no_products")


def search_results(parsed: DataFrame) -> DataFrame:
    rows = parsed.select("page_id", "request_id", F.posexplode("results").alias("pos", "r"))
    return rows.select("page_id", "request_id", (F.col("pos") + 1).alias("pos"), F.col("r.title").alias("title"),
                       F.col("r.href").alias("href"), F.col("r.price").alias("price"),
                       nonempty(F.col("r.publisher")).alias("publisher"))


# ------------------------------------------------------------------ products

def split_spec(spec: Column) -> dict[str, Column]:
    """Store B specification line -> language, pages, edition, code."""
    parts = F.transform(F.split(spec, SPEC_SEPARATOR), lambda p: strip_ws(p))
    has_sep = spec.contains(SPEC_SEPARATOR)
    def part(i):
        return F.when(has_sep, F.get(parts, i))
    digit_first = spec.rlike(r"^\p{Nd}")
    def no_oldal(c):
        return strip_ws(F.replace(c, F.lit(" oldal"), F.lit("")))
    def no_isbn(c):
        return strip_ws(F.replace(c, F.lit("ISBN:"), F.lit("")))
    return {
        "language": F.when(digit_first, F.lit("magyar")).otherwise(F.when(has_sep, F.get(parts, 0)).otherwise(spec)),
        "pages": F.when(digit_first, no_oldal(part(0))).otherwise(
            F.when(part(1).contains("oldal"), no_oldal(part(1)))),
        "edition": F.when(digit_first, part(1)).otherwise(part(2)),
        "code": F.when(digit_first, no_isbn(part(2))).otherwise(no_isbn(part(3))),
    }


def product_b(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """One raw store B record per product page, gaps filled from the request."""
    p = parsed.where(F.col("store") == "B").join(
        requests.select("request_id", F.col("title").alias("_rtitle"), F.col("page").alias("_rpage"),
                        F.col("rank").alias("_rrank")), "request_id", "left")
    price = F.when(F.col("b_price").isNull(), F.lit(None).cast("string")).when(
        F.col("b_price") == "", F.col("b_price_block")).otherwise(
        strip_ws(F.replace(F.col("b_price"), F.lit("RON"), F.lit(""))))
    spec = split_spec(F.col("b_spec"))
    crumbs = F.when(F.size("b_crumbs") > 0, F.array_join("b_crumbs", " > "))
    cols = {
        "page": F.col("_rpage").cast("string"),
        "rank": F.col("_rrank").cast("string"),
        "title": F.coalesce(nonempty(F.col("h1")), strip_ws(F.col("_rtitle"))),
        "author": F.col("b_author"),
        "publisher": F.col("b_publisher"),
        "price": price,
        "score": F.col("b_stars"),
        "reviews": F.col("b_favcount"),
        **spec,
        "category": crumbs,
    }
    return p.select("page_id", "request_id", *[nonempty(v).alias(k) for k, v in cols.items()])


def assemble_price(full: Column, fraction: Column) -> Column:
    """Whole part (the price text without the last occurrence of the fraction,
    stripped, without a trailing ' lei'), then '.' and the fraction."""
    whole = strip_ws(F.when(fraction.isNull(), full).otherwise(remove_last(full, fraction)))
    whole = F.when(whole.endswith(" lei"), F.left(whole, F.length(whole) - 4)).otherwise(whole)
    return F.when(full.isNull(), F.lit(None).cast("string")).when(
        fraction.isNull(), whole).otherwise(F.concat(whole, F.lit("."), fraction))


def remove_last(s: Column, part: Column) -> Column:
    """``s`` without the last occurrence of ``part`` (unchanged if absent)."""
    rev, rpart = F.reverse(s), F.reverse(part)
    i = F.instr(rev, rpart)
    without = F.concat(F.left(rev, i - 1), F.substr(rev, i + F.length(rpart)))
    return F.when((i > 0) & (F.length(part) > 0), F.reverse(without)).otherwise(s)


def product_c(parsed: DataFrame) -> DataFrame:
    p = parsed.where(F.col("store") == "C")
    both = F.col("c_score").isNotNull() & F.col("c_votes").isNotNull()
    def attr(label):
        return F.get(F.filter("c_attrs", lambda a: a["label"].contains(label)), 0)["value"]
    cols = {
        "title": F.col("h1"),
        "author": F.col("c_author"),
        "score": F.when(both, F.col("c_score")),
        "reviews": F.when(both, F.col("c_votes")),
        "price": assemble_price(F.col("c_price"), F.col("c_fraction")),
        **{f"category_{i + 1}": F.get("c_cats", i) for i in range(4)},
        **{k: attr(label) for k, label in C_ATTRIBUTE_LABELS.items()},
    }
    return p.select("page_id", "request_id", *[nonempty(v).alias(k) for k, v in cols.items()])


def rating_text(text: Column) -> tuple[Column, Column]:
    """'4.5 (12 review-uri)' -> ('4.5', '12'); no text or no '(' -> ('0', '0')."""
    has = text.isNotNull() & text.contains("(")
    score = strip_ws(F.substring_index(text, " (", 1))
    votes = F.regexp_extract(text, r"\(([0-9]+)", 1)
    return F.when(has, score).otherwise(F.lit("0")), F.when(has, votes).otherwise(F.lit("0"))


def product_l(parsed: DataFrame, requests: DataFrame, matches: DataFrame) -> DataFrame:
    """One raw store L record per product page that has a details list.
    ``matches`` holds (request_id, price) of each request's matched result."""
    p = parsed.where((F.col("store") == "L") & F.col("l_has_details"))
    p = p.join(requests.select("request_id", F.col("year").alias("_ryear"), F.col("page").alias("_rpage"),
                               F.col("title").alias("_rtitle")), "request_id", "left")
    p = p.join(matches.select("request_id", F.col("price").alias("_mprice")), "request_id", "left")
    labels = list(L_DETAIL_LABELS)
    tagged = F.transform("l_details", lambda t: F.struct(
        F.coalesce(*[F.when(t.contains(lb), F.lit(lb)) for lb in labels]).alias("label"), t.alias("text")))
    def last(lb):
        return F.try_element_at(F.filter("_tagged", lambda x: x["label"] == lb), F.lit(-1))["text"]
    score, votes = rating_text(F.col("l_rating"))
    p = p.withColumn("_tagged", tagged)
    details = {col: strip_ws(F.replace(last(lb), F.lit(lb), F.lit(""))) for lb, col in L_DETAIL_LABELS.items()}
    return p.select(
        "page_id", "request_id",
        F.col("_ryear").cast("string").alias("year"), F.col("_rpage").cast("string").alias("page"),
        strip_ws(F.col("_rtitle")).alias("title"), score.alias("average_score"), votes.alias("votes"),
        F.col("_mprice").alias("price"),
        *[details[c].alias(c) for c in ["categories", "author", "publisher", "cover_type", "publication_year",
                                        "num_pages", "format", "code"]],
    )
