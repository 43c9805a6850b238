"""Documents made up for the tests: invented words, copies and odd cases."""
import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, text_sha256 string"


def sentence(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7))) for _ in range(n))


def documents():
    """Rows of SCHEMA; the last three columns clash with names that operators
    could use inside."""
    rng = random.Random(3)
    base = [sentence(rng, 120) for _ in range(30)]
    near = base[0].replace(base[0].split()[60], "changed", 1)
    passage = sentence(rng, 40)
    texts = [*base, base[0], base[0], base[1], near, None, "", "   \n", "one two", "One  two", "ONE TWO three",
             f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}", f"{passage}\t{passage}", sentence(rng, 6000), "é ß 中文 <|endoftext|>  x"]
    rows = [(i, t, "x" if i % 2 else "y", None if i % 7 == 0 else f"s{i % 3}", "r", -i, "h") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, base[2], None, None, None, None, None), (None, None, None, None, None, None, None)]
