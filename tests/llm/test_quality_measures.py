import random
import re

from sparkloom.llm.quality import judge_quality, measure

SPACE = " \t\n\x0b\x0c\r"


def plain_measures(text):
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_measures_of_random_texts():
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "b", "é", "\u00a0", "\u2028", "#", "|", " ", " ", "\n", "\t", "\x0c", "\x1c", "𝄞"], k=rng.randint(0, 60)))
        assert measure(text) == plain_measures(text), repr(text)


def test_a_text_must_be_near_one_language_in_both_ways(spark):
    # Invented languages: one of plain words, one of words in capitals and digits.
    rng = random.Random(8)
    plain, loud = [f"{a}{b}" for a in "bdfgklmn" for b in ("ado", "iru", "ole")], [f"{a}{b}7" for a in "BDFGKLMN" for b in ("XA", "YI", "ZO")]
    texts = [(i, name, " ".join(rng.choices(words, k=400))) for i, (name, words) in enumerate([("plain", plain), ("loud", loud)] * 20)]
    odd = [(100, None, " ".join(rng.choices(plain, k=200) + ["Q" * 9 + "77"] * 150)), (101, None, None), (102, None, "")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(texts + odd, "doc_id long, lang string, text string")).collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in (100, 101, 102))
    assert max(got[i].class_distance + got[i].word_distance for i in range(40)) < 0.4
