"""Small texts, made up for the tests, that hold what real corpora get wrong."""

ODD = [
    (0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One two three"), (5, "a b c a b c a b c"), (6, "la " * 3000),
    (7, "Same line.\nsame LINE. \n\n\nother"), (8, "\n\n"), (9, "É é # * $ % & | < >"), (10, "x\x1cy \x85 z\x0b w\r\nv"),
    (11, "the quick brown fox jumps over the lazy dog near the river bank today"),
    (12, "So the quick, brown FOX jumps over the lazy dog near the river bank today. So?"), (13, "12345 !!! ..."),
    *((20 + k, f"Shared line\nown {k} text\n  SHARED LINE\t") for k in range(12)), (40, "漢字 かな " * 40), (41, "\U0001f600 \U0001f600"),
]


def odd_documents(spark):
    """The texts with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "zz", 1, True) for i, t in ODD], "doc_id long, text string, key string, line int, kept boolean").repartition(3)
