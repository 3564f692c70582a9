"""Table-driven cases for every column rule, including NULL, empty and overlapping inputs.

Each table row is (*inputs, expected); a whole table is evaluated in one job.
"""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from glowmart import functions as R

URL = "https://shop.example"


def evaluate_all(spark, expr, cases, types=None):
    """Apply ``expr`` to every case (a tuple of inputs); outputs in case order."""
    width = len(cases[0])
    cols = [f"c{i}" for i in range(width)]
    schema = ", ".join(["n int"] + [f"{c} {t}" for c, t in zip(cols, types or ["string"] * width)])
    df = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], schema)
    rows = df.select("n", expr(*[F.col(c) for c in cols]).alias("out")).orderBy("n").collect()
    return [r["out"] for r in rows]


def check(spark, expr, table, types=None):
    got = evaluate_all(spark, expr, [row[:-1] for row in table], types)
    wrong = [(row[:-1], g, row[-1]) for row, g in zip(table, got) if g != row[-1]]
    assert not wrong, wrong


def test_category_name(spark):
    check(spark, R.category_name, [
        (None, f"{URL}/products/care/eye-cream-12", "Eye-cream"),
        ("", f"{URL}/products/care/toner?page=1", "Toner"),
        (None, f"{URL}/about", ""),
        (" ", f"{URL}/products/care/toner-3", " "),
        ("Lip Balm ", f"{URL}/products/care/lip-balm-240", "Lip Balm "),
        (None, None, None),
        ("", f"{URL}/products/makeup/blush-338/", "Blush"),
        (None, f"{URL}/products/care/serum-essence-114", "Serum-essence"),
        ("toner", f"{URL}/products/care/toner-3", "toner"),
    ])


def test_brand_name(spark):
    check(spark, R.brand_name, [
        (None, f"{URL}/products/care/toner/acme/rose-mist", "ACME"),
        ("", f"{URL}/products/care/toner/acme/rose-mist/", "ROSE-MIST"),
        (" ", f"{URL}/products/care/toner/acme/rose-mist", " "),
        (None, None, None),
        (None, "rose-mist", None),
        ("Acme", f"{URL}/products/care/toner/other/rose-mist", "Acme"),
    ])


def test_product_name(spark):
    check(spark, R.product_name, [
        ("", f"{URL}/products/care/toner/acme/rose-mist", "ROSE-MIST"),
        (None, f"{URL}/products/care/toner/acme/rose-mist/", ""),
        ("Keep  Two  Spaces", f"{URL}/x/y", "Keep  Two  Spaces"),
        (None, None, None),
        (None, "rose-mist", "ROSE-MIST"),
        (None, f"{URL}/products/care/toner/acme/crème-rose", "CRÈME-ROSE"),
    ])


def test_review_count(spark):
    check(spark, R.review_count, [
        ("(128)", 128), ("(1.234)", None), ("12", None), (None, None), ("", None),
        ("(99999999999999999999)", None), ("see (7) reviews", 7),
    ])


def test_price(spark):
    check(spark, R.price, [
        ("Rp. 125.000", 125000), ("Rp.9.500", 9500), ("Rp 9.500", None), ("Price not available", None),
        ("Rp. 80.000 - Rp. 100.000", None), ("", None), (None, None), ("rp. 1.000", None),
        ("Rp. 1.234.567", 1234567), ("Rp.  5.000", 5000),
    ])


def test_product_rating(spark):
    check(spark, R.product_rating, [
        ("4.6", Decimal("4.60")), ("(128)", None), ("", None), (None, None), ("5", Decimal("5.00")),
        ("12.5", None),
    ])


def test_clean_description(spark):
    check(spark, R.clean_description, [
        (", Oily, Light, ", "Oily, Light"), ("Oily, Light", "Oily, Light"), ("  ,Dry", "Dry"), (None, None),
    ])


PROFILES = [
    ("Oily, Medium Light, Warm", ("Oily", "Light", "Warm")),
    ("Normal to Dry, Medium Dark, Cool Neutral", ("Dry", "Dark", "Neutral")),
    ("Combination, Medium, Cool", ("Combination", "Medium", "Cool")),
    ("Normal", ("Normal", "Unknown", "Unknown")),
    ("oily, light, warm", ("Unknown", "Unknown", "Unknown")),
    (None, ("Unknown", "Unknown", "Unknown")),
    (", Sensitive, Olive, ", ("Unknown", "Unknown", "Unknown")),
]


def test_profile_labels(spark):
    for i, rule in enumerate((R.skin_type, R.skin_tone, R.undertone)):
        check(spark, rule, [(text, labels[i]) for text, labels in PROFILES])


def test_thumb_flag(spark):
    check(spark, R.thumb_flag, [("thumb_up", 1), ("thumb_down", 0), (None, 0), ("THUMB_UP", 0)])


def test_review_rating(spark):
    check(spark, R.review_rating, [(4, 4), (None, 0), (0, 0)], types=["int"])


SHOPS = [
    ("LAZADA mall", "Lazada", "E-commerce"),
    ("fd flash sale on Shopee", "FD Flash Sale", "Other"),
    ("borma dago", "Borma", "Other"),
    ("JD-id", "JD-id", "E-commerce"),
    ("Hypermart", "Hypermart", "Supermarket"),
    ("Official Brand Store", "Official Brand Store", "Official Website"),
    ("Beauty Fest", "Beauty Fest", "Event"),
    ("female daily event", "female daily event", "Event"),
    (" Shopee ", " Shopee ", "E-commerce"),
    ("Blibli.com", "Blibli.com", "E-commerce"),
    (None, None, "Other"),
]


def test_purchase_point(spark):
    check(spark, R.purchase_point, [(shop, canonical) for shop, canonical, _ in SHOPS])


def test_platform(spark):
    check(spark, lambda c: R.platform(R.purchase_point(c)), [(shop, channel) for shop, _, channel in SHOPS])


AS_OF = dt.date(2025, 3, 1)


def test_review_date(spark):
    check(spark, R.review_date, [
        ("a day ago", AS_OF, dt.date(2025, 2, 28)),
        ("3 days ago", AS_OF, dt.date(2025, 2, 26)),
        ("30 hours ago", AS_OF, AS_OF),
        ("05 Feb 2025", AS_OF, dt.date(2025, 2, 5)),
        ("5 Feb 2025", AS_OF, dt.date(2025, 2, 5)),
        ("an hour ago", AS_OF, None),
        ("1 day ago", AS_OF, None),
        ("31 Feb 2025", AS_OF, None),
        ("05 Agu 2025", AS_OF, None),
        ("05 feb 2025", AS_OF, None),
        ("", AS_OF, None),
        (None, AS_OF, None),
        ("99999999999 days ago", AS_OF, None),
        ("posted 2 days ago", AS_OF, dt.date(2025, 2, 27)),
    ], types=["string", "date"])


def test_recommendation(spark):
    check(spark, R.recommendation, [
        ("Ana recommends this", "thumb_up"), ("Ana doesn't recommend this", "thumb_down"), (None, None),
    ])


def test_surrogate_key_matches_md5_prefix(spark):
    urls = [f"{URL}/products/care/toner/acme/rose-mist", "é/ü", ""]
    want = [int(hashlib.md5(u.encode("utf-8")).hexdigest()[:15], 16) for u in urls]
    check(spark, R.surrogate_key, [(u, w) for u, w in zip(urls, want)] + [(None, None)])
    assert all(0 <= w < 2**60 for w in want)


def test_star_rating_counts_filled_icons(spark):
    full = '<i class="icon-ic_big_star_full"></i>'
    check(spark, R.star_rating, [
        (full * 3 + '<i class="icon-ic_big_star_empty"></i>', 3), ("<div></div>", 0), (None, 0),
    ])
