"""Small made-up documents with NULLs, empty and long texts, ties and repeated rows."""

SCHEMA = "doc_id long, text string, lang string, source string, n int, node string, row string"
LONG = "the cat sat on a mat and looked at the moon " * 4000

TEXTS = [None, "", " \n\t ", "one", "One", "ONE", "é", "É", "日本語 テキスト", "😀 😀", "a <|endoftext|> b", "x" * 300,
         "a  b\n c\n\n", "it's 10 o'clock\r\n", LONG, LONG.upper(), "same text here", "same text here"]


def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i, "x", None)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id", None, None, None, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
