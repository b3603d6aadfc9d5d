"""Small made-up documents for the tests, odd ones among them."""

import random

WORDS = ("river stone market window garden letter morning silver travel music bridge winter paper "
         "orange village candle summer forest harbor number simple yellow doctor planet animal "
         "thunder copper violin meadow rocket basket island mirror pepper saddle ticket").split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, extra=True):
    """Texts, copies, near copies, shared lines, nulls, an empty and a very long text."""
    rng = random.Random(4)
    texts = ["\n".join(sentence(rng, 14) for _ in range(5)) for _ in range(25)]
    near = texts[3].split(" ")
    near[8] = "changed"
    shared = sentence(rng, 20)
    texts += [texts[0], texts[0], " ".join(near), texts[5] + "\n" + shared, shared + "\n" + texts[6][:90],
              "", None, "one two", "one two", "Ünï çödé " * 8, "a\n\n\nb", "x" * 60,
              "\n".join(sentence(rng, 300) for _ in range(700))]
    rows = [(i * 3, t, "en", ("web", "books", None)[i % 3], None) for i, t in enumerate(texts)]
    rows += [rows[2], (None, "no id but some words in it", None, None, 5), (9, sentence(rng, 30), "de", "web", 1)]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    df = spark.createDataFrame(rows, kind)
    if extra:  # names that the operators use themselves
        for name in ("key", "doc", "version", "lines", "steps", "rate", "copies", "draw", "row", "class_id",
                     "score", "shard", "component"):
            df = df.selectExpr("*", f"lang as {name}")
    return df


def by_id(df, *columns):
    return sorted(((r["doc_id"], *(r[c] for c in columns)) for r in df.collect()),
                  key=lambda r: tuple((x is None, x) for x in r))
