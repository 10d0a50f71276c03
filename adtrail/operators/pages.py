"""Stored pages: classify them and read their raw parts in one DOM pass.

``page_parts`` runs once per page inside ``mapInArrow`` and returns only raw
pieces (texts, attributes, lists of text nodes).  Everything that combines
those pieces into card fields is a native Spark expression in
``operators.extract``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions import html_dom as dom

US_HOST = "www.autolot.example"
BY_HOST = "cars.avtoplac.example"

US_LISTING, BY_LISTING, US_RESULTS, BY_RESULTS = "us_listing", "by_listing", "us_results", "by_results"

_S = T.StringType()
_AS = T.ArrayType(_S)
GROUP = T.StructType([T.StructField("category", _S), T.StructField("items", _AS)])
PAIR = T.StructType([T.StructField("key", _S), T.StructField("value", _S)])
NODES_PAIR = T.StructType([T.StructField("key", _S), T.StructField("nodes", _AS)])
BADGE = T.StructType([T.StructField("kind", _S), T.StructField("text", _S)])

PARTS = T.StructType(
    [
        T.StructField("has_root", T.BooleanType()),
        T.StructField("title", _S),
        T.StructField("price_primary", _S),
        T.StructField("price_secondary", _S),
        T.StructField("exchange", _S),
        T.StructField("comment_nodes", _AS),
        T.StructField("location", _S),
        T.StructField("gallery", _AS),
        T.StructField("groups", T.ArrayType(GROUP)),
        T.StructField("specs", T.ArrayType(PAIR)),
        T.StructField("price_rows", T.ArrayType(_AS)),
        T.StructField("has_history", T.BooleanType()),
        T.StructField("history", T.ArrayType(NODES_PAIR)),
        T.StructField("badges", T.ArrayType(BADGE)),
        T.StructField("badge_payload", _S),
        T.StructField("has_warranty", T.BooleanType()),
        T.StructField("params", _S),
        T.StructField("description", _S),
        T.StructField("has_options_wrap", T.BooleanType()),
        T.StructField("next_data", _S),
        T.StructField("links", _AS),
    ]
)


def page_kind(url: Column) -> Column:
    """Which of the four page kinds a URL is (NULL for others)."""
    host = F.try_parse_url(url, F.lit("HOST"))
    path = F.try_parse_url(url, F.lit("PATH"))
    return (
        F.when((host == US_HOST) & path.startswith("/vehicledetail/"), F.lit(US_LISTING))
        .when((host == BY_HOST) & path.rlike("[0-9]$"), F.lit(BY_LISTING))
        .when((host == US_HOST) & (path == "/shopping/results/"), F.lit(US_RESULTS))
        .when((host == BY_HOST) & (path == "/filter"), F.lit(BY_RESULTS))
    )


def _text(el):
    return el.text() if el is not None else None


def _us_listing(root: dom.Element) -> dict:
    overview = dom.first(root, "section.listing-overview")
    if overview is None:
        return {"has_root": False}
    price_section = dom.first(root, "div.price-section")
    notes = dom.first(root, "div.sellers-notes")
    address = dom.first(root, "div.dealer-address")
    slides = dom.first(overview, "div.modal-slides-and-controls")
    basics = dom.first(root, "section.sds-page-section.basics-section")
    basics_dl = dom.first(basics, "dl.fancy-description-list")
    specs = []
    if basics_dl is not None:
        for dt_el, dd_el in zip(dom.select(basics_dl, "dt"), dom.select(basics_dl, "dd")):
            nodes = dd_el.stripped_nodes()
            specs.append({"key": dt_el.text().strip(), "value": nodes[0] if nodes else None})
    groups = []
    features = dom.first(root, "section.sds-page-section.features-section")
    features_dl = dom.first(features, "dl.fancy-description-list")
    if features_dl is not None:
        for dt_el, dd_el in zip(dom.select(features_dl, "dt"), dom.select(features_dl, "dd")):
            groups.append({"category": dt_el.text().strip(), "items": dd_el.stripped_nodes()})
    all_features = dom.first(root, "div.all-features-text-container")
    if all_features is not None:
        groups.append({"category": "features", "items": all_features.stripped_nodes()})
    history_section = dom.first(root, "section.sds-page-section.vehicle-history-section")
    history_dl = dom.first(history_section, "dl.fancy-description-list")
    history = []
    if history_dl is not None:
        for dt_el, dd_el in zip(dom.select(history_dl, "dt"), dom.select(history_dl, "dd")):
            history.append({"key": dt_el.text().strip(), "nodes": dd_el.stripped_nodes()})
    price_div = dom.first(root, "div.price-history")
    rows = None
    if price_div is not None:
        rows = [[td.text() for td in dom.select(tr, "td")] for tr in dom.select(price_div, "tr")]
    badging = dom.first(root, "div.vehicle-badging")
    badges = [{"kind": None, "text": s.text()} for s in dom.select(badging, "span.sds-badge__label")]
    return {
        "has_root": True,
        "title": _text(dom.first(root, ".listing-title")),
        "price_primary": _text(dom.first(price_section, "span.primary-price")),
        "comment_nodes": notes.stripped_nodes() if notes is not None else None,
        "location": _text(address),
        "gallery": [img.get("src") for img in dom.select(slides, "img.swipe-main-image")],
        "groups": groups,
        "specs": specs,
        "price_rows": rows,
        "has_history": history_section is not None,
        "history": history,
        "badges": badges,
        "badge_payload": badging.get("data-override-payload") if badging is not None else None,
        "has_warranty": dom.first(root, "section.sds-page-section.warranty_section") is not None,
    }


BY_BADGE_KINDS = ("badge--top", "badge--parts", "badge--wreck", "badge--vin")


def _by_listing(root: dom.Element) -> dict:
    card = dom.first(root, "div.card")
    script = dom.first(root, "script#__NEXT_DATA__")
    next_data = script.text() if script is not None else None
    if card is None:
        return {"has_root": False, "next_data": next_data}
    stage = dom.first(card, "div.gallery__stage-shaft")
    gallery = []
    for frame in dom.select(stage, "div.gallery__frame"):
        img = dom.first(frame, "img")
        srcset = img.get("data-srcset") if img is not None else None
        tokens = (srcset or "").split()
        gallery.append(tokens[0] if tokens else None)
    badges = []
    for div in dom.select(dom.first(card, "div.card__labels"), "div"):
        classes = div.classes
        if len(classes) >= 2 and classes[1] in BY_BADGE_KINDS:
            badges.append({"kind": classes[1], "text": div.text()})
    groups = []
    for section in dom.select(card, "div.card__options-section"):
        groups.append(
            {
                "category": _text(dom.first(section, ".card__options-category")),
                "items": [i.text() for i in dom.select(section, ".card__options-item")],
            }
        )
    notes = dom.first(card, ".card__comment-text")
    return {
        "has_root": True,
        "title": _text(dom.first(card, ".card__title")),
        "price_primary": _text(dom.first(card, ".card__price-primary")),
        "price_secondary": _text(dom.first(card, ".card__price-secondary")),
        "exchange": _text(dom.first(card, ".card__exchange-title")),
        "comment_nodes": notes.stripped_nodes() if notes is not None else None,
        "location": _text(dom.first(card, ".card__location")),
        "gallery": gallery,
        "groups": groups,
        "badges": badges,
        "params": _text(dom.first(card, "div.card__params")),
        "description": _text(dom.first(card, "div.card__description")),
        "has_options_wrap": dom.first(card, ".card__options-wrap") is not None,
        "next_data": next_data,
    }


def _results(root: dom.Element, card_selector: str, link_selector: str) -> dict:
    links = []
    for card in dom.select(root, card_selector):
        link = dom.first(card, link_selector)
        if link is not None and link.get("href") is not None:
            links.append(link.get("href"))
    return {"has_root": True, "links": links}


def parse_page(kind: str | None, html: str | None) -> dict | None:
    """Raw parts of one page; NULL for pages of no known kind or without HTML."""
    if kind is None or html is None:
        return None
    root = dom.parse(html)
    if kind == US_LISTING:
        return _us_listing(root)
    if kind == BY_LISTING:
        return _by_listing(root)
    if kind == US_RESULTS:
        return _results(root, "div.vehicle-card", "a.image-gallery-link")
    if kind == BY_RESULTS:
        return _results(root, "div.listing-item", "a.listing-item__link")
    return None


def _parts_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_type = _to_arrow(PARTS)
    for batch in batches:
        cols = batch.to_pydict()
        parts = [parse_page(k, h) for k, h in zip(cols["_kind"], cols["_html"])]
        out = {name: values for name, values in cols.items() if name not in ("_html",)}
        arrays = [pa.array(out[name], type=batch.schema.field(name).type) for name in out]
        arrays.append(pa.array(parts, type=arrow_type))
        yield pa.RecordBatch.from_arrays(arrays, names=list(out) + ["parts"])


def _to_arrow(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_to_arrow(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _to_arrow(f.dataType)) for f in dtype.fields])
    raise TypeError(dtype)


def with_page_parts(pages: DataFrame, keep: list[str] | None = None, kinds: list[str] | None = None) -> DataFrame:
    """Classify pages and add the ``parts`` struct of each 200 page with HTML.

    ``keep`` lists the page columns carried along (default url, http_status,
    fetched_at).  The DOM pass is the only Python in the page jobs; it runs
    per Arrow batch, so pages are never funnelled through one task.  With
    ``kinds``, pages of other kinds are dropped before the DOM pass.
    """
    from adtrail.session import ship_package

    keep = keep or ["url", "http_status", "fetched_at"]
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    staged = pages.select(
        *keep,
        page_kind(F.col("url")).alias("_kind"),
        F.when(ok, F.col("html")).alias("_html"),
    )
    if kinds:
        staged = staged.where(F.col("_kind").isin(*kinds))
    schema = T.StructType(
        [f for f in staged.schema.fields if f.name != "_html"] + [T.StructField("parts", PARTS)]
    )
    ship_package(pages.sparkSession)
    return staged.mapInArrow(_parts_batches, schema).withColumnRenamed("_kind", "kind")
