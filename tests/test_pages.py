"""Page extraction on small pages built here (all content is made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from adtrail.functions import html_dom as dom
from adtrail.plans import page_jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 3, 1, 12, tzinfo=UTC)

US_PAGE = """<!DOCTYPE html><html><head><script>var x = "</p>";</script></head><body>
<section class="listing-overview">
 <div class="modal-slides-and-controls"><img class="swipe-main-image" src="g1.jpg"/><img class="swipe-main-image" src="g2.jpg">
 </div>
 <h1 class="listing-title">2020 Obrin Quill Limited</h1>
 <div class="price-section"><span class="primary-price">$44,800</span></div>
 <div class="vehicle-badging" data-override-payload='{"bodystyle": "SUV"}'>
  <span class="sds-badge__label">Great Deal</span><span class="sds-badge__label">Home Delivery</span></div>
</section>
<div class="price-history"><table><tr><td>1/12/23</td><td>x</td><td>$46,176</td></tr>
<tr><td>2/14/23</td><td>x</td><td>$44,955</td></tr></table></div>
<section class="sds-page-section basics-section"><dl class="fancy-description-list">
 <dt> Drivetrain </dt><dd>Front-wheel Drive</dd><dt>VIN</dt><dd>KGB92</dd><dt>Transmission</dt><dd>Automatic</dd>
 <dt>MPG</dt><dd>17–23</dd><dt>Fuel type</dt><dd>Gasoline</dd><dt>Engine</dt><dd>2.0L I4</dd>
 <dt>Exterior color</dt><dd>Silver, Frost</dd><dt>Mileage</dt><dd><span> </span>56,537 mi.</dd>
 <dt>Interior color</dt><dd>Black</dd><dt>Stock #</dt><dd>-</dd><dt>Transmission</dt><dd>8-Speed Automatic</dd>
</dl></section>
<section class="sds-page-section features-section"><dl class="fancy-description-list">
 <dt>Convenience</dt><dd><ul><li>Heated seats</li><li> </li><li>Remote start</li></ul></dd></dl></section>
<div class="all-features-text-container"><p>ABS</p><p>Brake &amp; Assist</p></div>
<section class="sds-page-section vehicle-history-section"><dl class="fancy-description-list">
 <dt>Accidents or damage</dt><dd>None reported</dd><dt>Open recall</dt><dd><p>1</p><p>open recall</p></dd></dl></section>
<section class="sds-page-section warranty_section"><p>Limited warranty</p></section>
<div class="sellers-notes">Clean car<br/>ask
us</div><div class="dealer-address">1675 Commerce Pkwy, Northgate, FL 33125</div>
<footer><p>Prices exclude tax<p>Contact</footer></body></html>"""

US_BROKEN = """<html><body><section class="listing-overview"><h1 class="listing-title">2019 A</h1>
<div class="vehicle-badging" data-override-payload='not json'></div>
<section class="sds-page-section basics-section"><dl class="fancy-description-list"><dt>VIN</dt><dd>V9</dd>
</dl></section><div class="price-history"><table><tr><td>1</td><td>2</td></tr></table></div></body></html>"""

US_REMOVED = "<html><body><div class='nothing'>gone</div></body></html>"

BY_STATE = {"props": {"initialState": {"advert": {
    "advert": {"id": 77, "publicUrl": "https://cars.avtoplac.example/a/b/77", "photos": [{"u": 1}],
               "properties": [{"name": "m", "value": 5}]},
    "similarAdverts": [{"id": 78, "publicUrl": "u78"}, {"id": 77, "publicUrl": "u77"}, {"id": 78, "publicUrl": "u78"}],
}}}}

BY_PAGE = """<html><body><div class="card"><div class="gallery__stage-shaft">
<div class="gallery__frame"><img data-srcset="p1.jpg 1x, p1b.jpg 2x"></div><div class="gallery__frame"><img data-srcset="p2.jpg"></div></div>
<h1 class="card__title">Продажа Kestrel Nimbus, 2007 г.</h1><div class="card__price-primary">156 071 р.</div>
<div class="card__price-secondary">≈ 52 000 $</div><div class="card__exchange-title">Обмен</div>
<div class="card__labels"><div class="badge badge--top">x</div><div class="badge badge--other">no</div>
<div class="badge badge--wreck">Аварийная</div></div>
<div class="card__params">2007 г., робот</div><div class="card__description">седан, белый</div>
<div class="card__comment-text"><p>строка  один</p><p> два </p></div><div class="card__location">Борисов</div>
<div class="card__options-wrap"><div class="card__options-section"><h4 class="card__options-category">Комфорт</h4>
<p class="card__options-item"> Люк</p><p class="card__options-item">Кожа</p></div></div></div>
<script id="__NEXT_DATA__" type="application/json">""" + json.dumps(BY_STATE) + "</script></body></html>"

BY_TRUNCATED = BY_PAGE.replace('"similarAdverts"', '"similarAdverts').replace("</script>", "</script>")[:-40] + "</script></body></html>"

US_RESULTS = """<html><body><div class="vehicle-card"><a class="image-gallery-link" href="/vehicledetail/1/">x</a></div>
<div class="vehicle-card"><h2>no link</h2></div><div class="vehicle-card"><div><a class="image-gallery-link" href="https://other/2">y</a>
<a class="image-gallery-link" href="/vehicledetail/3/">z</a></div></div></body></html>"""

BY_RESULTS = """<html><body><div class="listing-item"><a class="listing-item__link" href="/a/b/10">a</a></div></body></html>"""

PAGES = [
    ("https://www.autolot.example/vehicledetail/100/", 200, US_PAGE, T0),
    ("https://www.autolot.example/vehicledetail/100/", 200, US_PAGE, T0 + dt.timedelta(days=1)),
    ("https://www.autolot.example/vehicledetail/101/", 200, US_BROKEN, T0),
    ("https://www.autolot.example/vehicledetail/102/", 200, US_REMOVED, T0),
    ("https://www.autolot.example/vehicledetail/103/", 404, "", T0),
    ("https://www.autolot.example/vehicledetail/104/?x=1", 200, None, T0),
    ("https://cars.avtoplac.example/a/b/77", 200, BY_PAGE, T0),
    ("https://cars.avtoplac.example/a/b/79", 200, BY_TRUNCATED, T0),
    ("https://www.autolot.example/shopping/results/?page=1", 200, US_RESULTS, T0),
    ("https://cars.avtoplac.example/filter?page=2", 200, BY_RESULTS, T0),
    ("https://cars.avtoplac.example/filter?page=3", 503, "err", T0),
]


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    df = spark.createDataFrame(PAGES, "url string, http_status int, html string, fetched_at timestamp")
    df.write.parquet(str(folder / "fetched_pages.parquet"))
    return str(folder)


def by_url(df, key="url"):
    return {r[key]: r for r in df.collect()}


def test_dom_helper_handles_unclosed_tags_and_entities():
    root = dom.parse("<div class='a b'><p>one<p>two &amp; three</div><span class='b'>x</span>")
    assert [e.text() for e in dom.select(root, "div.a p")] == ["one", "two & three"]
    assert dom.first(root, "div.b.a") is not None and dom.first(root, "div.c") is None
    assert [e.tag for e in dom.select(root, ".b")] == ["div", "span"]


def test_spec_sheets_and_card_ids(spark, pages_dir):
    specs = by_url(page_jobs.extract_spec_sheets(spark, pages_dir))
    assert set(specs) == {"https://www.autolot.example/vehicledetail/100/",
                          "https://www.autolot.example/vehicledetail/101/"}
    s100 = specs["https://www.autolot.example/vehicledetail/100/"]
    assert s100.specs["transmission"] == "8-Speed Automatic" and s100.specs["drivetrain"] == "Front-wheel Drive"
    assert s100.specs["mileage"] == "56,537 mi." and s100.missing == []
    assert specs["https://www.autolot.example/vehicledetail/101/"].missing[0] == "transmission"
    ids = page_jobs.resolve_card_ids(spark, pages_dir).collect()
    assert sorted((r.card_id, r.source) for r in ids) == [("KGB92", "vin"), ("KGB92", "vin"), ("V9", "vin")]


def test_us_fields(spark, pages_dir):
    url = "https://www.autolot.example/vehicledetail/100/"
    assert by_url(page_jobs.extract_gallery_urls(spark, pages_dir))[url].gallery == ["g1.jpg", "g2.jpg"]
    opts = by_url(page_jobs.extract_option_groups(spark, pages_dir))[url].options
    assert [(g.category, g["items"]) for g in opts] == [
        ("Convenience", ["Heated seats", "Remote start"]), ("features", ["ABS", "Brake & Assist"])]
    hist = by_url(page_jobs.extract_price_history_text(spark, pages_dir))
    assert hist[url].price_history == "1/12/23: $46,176 | 2/14/23: $44,955 "
    assert hist["https://www.autolot.example/vehicledetail/101/"].price_history == ""
    vh = by_url(page_jobs.extract_vehicle_history_text(spark, pages_dir))
    assert vh[url].vehicle_history == "Accidents or damage: None reported | Open recall: 1|open recall "
    labels = by_url(page_jobs.extract_badge_labels(spark, pages_dir))
    assert labels[url].labels == "Great Deal|Home Delivery|VIN: KGB92|Included warranty"
    text = by_url(page_jobs.extract_text_fields(spark, pages_dir))
    assert text[url].comment == "Clean car|ask|us" and text[url].title == "2020 Obrin Quill Limited"
    assert text["https://www.autolot.example/vehicledetail/101/"].price_primary is None
    assert text["https://www.autolot.example/vehicledetail/101/"].location == ""
    desc = by_url(page_jobs.compose_descriptions(spark, pages_dir))
    assert desc[url].description == (
        "2020, 8-Speed Automatic, 2.0L I4, Gasoline (17–23 mpg), 56 537 mi. | SUV, Front-wheel Drive, Silver  Frost")
    assert desc["https://www.autolot.example/vehicledetail/101/"].description is None


def test_us_cards_flag_errors_and_skip_pages_without_cards(spark, pages_dir):
    cards = page_jobs.extract_us_cards(spark, pages_dir).collect()
    assert sorted((r.url, r.parse_error) for r in cards) == [
        ("https://www.autolot.example/vehicledetail/100/", False),
        ("https://www.autolot.example/vehicledetail/100/", False),
        ("https://www.autolot.example/vehicledetail/101/", True),
    ]
    bad = [r for r in cards if r.parse_error][0]
    assert bad.card_id == "V9" and bad.title is None and bad.gallery is None


def test_by_site_tables(spark, pages_dir):
    card = {r.card_id: r for r in page_jobs.by_site_crawl(spark, pages_dir).collect()}
    assert sorted(card) == ["77", "79"]
    c = card["77"]
    assert c.card_id == "77" and c.labels == "Top|Аварийная" and c.comment == "строка  один|два"
    assert c.description == "2007 г., робот | седан, белый" and c.price_secondary == "≈ 52 000 $"
    gal = page_jobs.by_site_gallery(spark, pages_dir).collect()
    assert sorted((r.ind, r.url) for r in gal if r.card_id == "77") == [(1, "p1.jpg"), (2, "p2.jpg")]
    opts = page_jobs.by_site_options(spark, pages_dir).collect()
    assert sorted((r.category, r.item) for r in opts if r.card_id == "77") == [("Комфорт", " Люк"), ("Комфорт", "Кожа")]


def test_embedded_state_edges_and_components(spark, pages_dir):
    state = by_url(page_jobs.extract_embedded_state(spark, pages_dir))
    good = state["https://cars.avtoplac.example/a/b/77"]
    assert good.advert_id == 77 and json.loads(good.photos) == [{"u": 1}]
    assert json.loads(good.advert)["publicUrl"] == "https://cars.avtoplac.example/a/b/77"
    assert state["https://www.autolot.example/vehicledetail/100/"].bodystyle == "SUV"
    assert state["https://www.autolot.example/vehicledetail/101/"].bodystyle is None
    cut = state["https://cars.avtoplac.example/a/b/79"]
    assert (cut.advert_id, cut.advert, cut.photos) == (None, None, None)
    edges = page_jobs.similar_ad_edges(spark, pages_dir).collect()
    assert sorted((r.id, r.similar_id) for r in edges) == [(77, 77), (77, 78), (77, 78)]
    comps = sorted(tuple(r) for r in page_jobs.similar_ad_components(spark, pages_dir).collect())
    assert comps == [(77, 77, 2), (78, 77, 2)]


def test_listing_links_and_slugs(spark, pages_dir):
    links = page_jobs.extract_listing_links(spark, pages_dir).collect()
    got = sorted((r.page_url.split("?")[0], r.pos, r.url) for r in links)
    assert got == [
        ("https://cars.avtoplac.example/filter", 0, "https://cars.avtoplac.example/a/b/10"),
        ("https://www.autolot.example/shopping/results/", 0, "https://www.autolot.example/vehicledetail/1/"),
        ("https://www.autolot.example/shopping/results/", 1, "https://other/2"),
    ]
    slugs = by_url(page_jobs.url_slugs(spark, pages_dir))
    assert slugs["https://cars.avtoplac.example/a/b/77"].card_id == "77"
    q = slugs["https://www.autolot.example/vehicledetail/104/?x=1"]
    assert q.has_query and q.slug == "https---www-autolot-example-vehicledetail-104-"


def test_classify_outcomes(spark, pages_dir, tmp_path):
    from adtrail import schemas
    from adtrail.operators import registry

    site = "https://www.autolot.example"
    ads = spark.createDataFrame(
        [(1, site, "/vehicledetail/100/", 1, 1, T0, None, 0, None),
         (2, site, "/vehicledetail/101/", 1, 1, T0, None, 0, None),
         (3, site, "/vehicledetail/102/", 1, 1, T0, None, 0, None),
         (4, site, "/vehicledetail/103/", 1, 1, T0, None, 0, None),
         (5, site, "/vehicledetail/104/?x=1", 1, 1, T0, None, 0, None),
         (6, site, "/vehicledetail/999/", 1, 1, T0, None, 0, None)],
        schemas.REGISTRY_ADS,
    )
    ads.write.parquet(pages_dir + "/ads.parquet")
    got = {r.ads_id: r.ad_status for r in page_jobs.classify_scrape_outcomes(spark, pages_dir).collect()}
    assert got == {1: 2, 2: -1, 3: 1, 4: 1, 5: 1}
    assert registry.DELISTED == 1


def test_by_site_csv_copy_equals_parsed_cards(spark, pages_dir):
    written = page_jobs.by_site_crawl(spark, pages_dir)
    parsed = page_jobs.by_site_tables(page_jobs.by_site_cards(spark, pages_dir))["card"]
    assert sorted(map(repr, written.collect())) == sorted(map(repr, parsed.collect()))


def test_by_site_prices(spark, pages_dir):
    got = {r.card_id: (r.price_byn, r.price_usd) for r in page_jobs.by_site_prices(spark, pages_dir).collect()}
    assert got["77"] == (156071, 52000)
