import os

import pytest

from lethe.llm.tables import share_package

# Made up for the tests: texts with copies, near copies, odd white space, symbols and other scripts.
PROSE = ("The river runs slowly past the old mill and the miller counts his sacks of grain each "
         "morning before the sun has cleared the line of poplars on the far bank of the water. ")
VARIED = " ".join(f"word{i} stands{i % 7} here{i % 11}" for i in range(120))


def odd_texts():
    near = VARIED.replace("word60", "changed")
    return [VARIED, VARIED, near, None, "", " \n\t ", "one", "One", "two words", "a b c d", "A B c d e",
            PROSE * 3, PROSE + "tail", "x\n" + PROSE + "\nx\nx \nx", "été été été été été été",
            "line one\nline two\nline one\n\nline one", "#$% <> |&* a#b", "don't  'tis\n\n\nok ", PROSE[:99], PROSE[:100],
            "日本語 の テキスト です", "word. " * 5000, near + " end", "\x1c\x85 a\x00b", VARIED[:400] + PROSE[:150]]


@pytest.fixture
def documents(spark):
    """Odd rows: nulls, a repeated row, ties, and extra columns with working names."""
    share_package(spark)
    rows = [(i * 3 + 1, t, None if i % 5 == 4 else f"s{i % 3}", i, "k") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int, key string")


@pytest.fixture
def no_documents(documents):
    return documents.filter("false")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
