"""Made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, word string, mask long"
WORDS = {
    "en": "the of and to in that was with for on house river garden window morning letter summer answer".split(),
    "de": "der die und nicht mit auch über schön haus fluss garten fenster morgen brief sommer antwort ich".split(),
}


def sentence(rnd: random.Random, lang: str = "en", words: int = 12) -> str:
    return " ".join(rnd.choice(WORDS[lang]) + str(rnd.randrange(40)) * (rnd.random() < 0.5) for _ in range(words)) + "."


def prose(rnd: random.Random, sentences: int = 8, lang: str = "en") -> str:
    return " ".join(sentence(rnd, lang, rnd.randint(6, 14)) for _ in range(sentences))


def frame(spark, texts, first_id=0):
    """Documents with these texts, and columns whose names operators use inside."""
    return spark.createDataFrame([(first_id + i, text, "en", "x", 1) for i, text in enumerate(texts)], SCHEMA)
