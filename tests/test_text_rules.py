"""Column rules of the catalog on hand-made rows, odd ones included."""

from decimal import Decimal

from pyspark.sql import functions as F

from hemline.functions import literals, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_clean_price(spark):
    got = one_col(spark, ["Now £12.50", "1,299.00", "-5", "12.50 20.00", "n/a", "12.00 GBP",
                          "Was £60.00 Now £40.00", ".", "", None], text.clean_price)
    assert got == [Decimal("12.50"), Decimal("1299.00"), Decimal("5.00"), None, None,
                   Decimal("12.00"), None, None, None, None]


def test_brand_from_name(spark):
    names = ["New Look boxy Gilet", "adidas Originals top", "& Other coat", " ", "", None,
             "\xa0Émile  Zola　dress", "ONE"]
    got = one_col(spark, names, text.brand_from_name)
    assert got == ["New Look", "adidas", "&", "Unknown", None, None, "Émile Zola", "ONE"]


def test_brand_words_are_split_on_any_white_space(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    names = [f"{s}New{s}{s}Look{s}top" for s in spaces] + [f"{s}{s}" for s in spaces]
    assert one_col(spark, names, text.brand_from_name) == ["New Look"] * len(spaces) + ["Unknown"] * len(spaces)
    assert one_col(spark, names, text.strip_ws) == [name.strip() for name in names]


def test_normalize_brand(spark):
    got = one_col(spark, ["Pull&Bear", "Café  Noir", "& Co", "&", "  Topshop\xa0"],
                  text.normalize_brand)
    assert got == ["pullbear", "caf noir", " co", "", "topshop"]


def test_short_brand(spark):
    got = one_col(spark, ["New Look", "From London, Dr. Foo", ".", "O’Neill Kids"], text.short_brand)
    assert got == ["New", "Dr", "Unknown", "ONeill"]


def test_category_group(spark):
    got = one_col(spark, ["denim jacket", "sweatshirt", "shirt dress", "bootcut jeans", "bag", None,
                          "Shirt Dresses"], text.category_group)
    assert got == ["Outerwear", "Sweats & Knitwear", "Tops", "Bottoms", "Other", "Other", "Tops"]


def test_neutral_color(spark):
    assert one_col(spark, ["Off-White", "gray", None, "BLACK"], text.neutral_color) == \
        [True, False, False, True]


def test_main_material(spark):
    assert one_col(spark, ["Cotton , soft", "Wool", ""], text.main_material) == \
        ["Cotton ", "Wool", None]


def test_size_rules(spark):
    df = spark.createDataFrame([("UK 4.5",), ("EU 38",), ("PLUS",), ("uk 8",), ("",)], "l string")
    rows = df.select(text.size_region("l"), text.size_number("l")).collect()
    assert [tuple(r) for r in rows] == [("UK", 4.0), ("EU", 38.0), ("US", None), ("Other", 8.0),
                                        ("Other", None)]
    pieces = one_col(spark, ["UK 4,UK 6, UK 6", "S,", None], text.size_pieces)
    assert pieces == [["UK 4", "UK 6", "UK 6"], ["S", ""], None]


def test_description_literals(spark):
    # Made-up scraped descriptions, including malformed ones.
    rows = [
        "[{'Brand': 'Acme'}, {'About Me': \"it's cotton, soft\"}]",
        "oops",
        None,
        "{'Brand': 'X'}",
        "[{'Brand': 'A'}, 'junk']",
        "[{'Brand': 'Ilda\\xa0Venzan'}, {'About Me': None}]",
        "[{'Brand': 'Cut",
        "[{'About Me': 'x'}, {'Brand': 'B1'}, {'Brand': 'B2'}]",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    got = [tuple(r) for r in df.select(literals.parse_description("d").alias("p"))
           .select("p.parsed", "p.brand", "p.about_me").collect()]
    assert got == [
        (True, "Acme", "it's cotton, soft"),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "A", None),
        (True, "Ilda\xa0Venzan", None),
        (False, None, None),
        (True, "B1", "x"),
    ]


def test_image_literals(spark):
    df = spark.createDataFrame([("['a', 'b', 'a']",), ("[]",), (None,), ("nope",)], "i string")
    got = [r[0] for r in df.select(F.size(literals.parse_images("i").getField("items"))).collect()]
    assert got == [3, 0, None, None]
