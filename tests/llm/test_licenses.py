import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.support import collect_rows
from tillhouse.llm.license_notices import TEMPLATES
from tillhouse.llm.licenses import WORD_PATTERN, scan_licenses


def test_detects_phrases_and_notices_regardless_of_formatting(spark):
    bsd = dict(TEMPLATES)["bsd"]
    expected = {
        "MIT\n-- License; the GNU General_Public_LICENSE, mit license": (
            [0, 4, 7],
            ["gpl", "mit"],
        ),
        "submit license, mit licenses, mité license, MİT license, mit": ([], []),
        "Licensed under CC BY-NC 4.0.": ([], ["cc-by-nc"]),
        bsd.upper()
        .replace(" ", "\n * ")
        .replace("PERMITTED", "allowed"): ([], ["bsd"]),
        " ".join(sorted(bsd.split())): ([], []),
        bsd[: len(bsd) // 2]: ([], []),
        f"{text(1, 100_000)} {bsd} apache license": ([100_039], ["apache", "bsd"]),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], [])),
    }
    scanned_df = scan_licenses(documents(spark, [*enumerate(expected)] * 2))
    rows = collect_rows(scanned_df, "doc_id", "places.word", "labels", "score")
    assert rows[::2] == rows[1::2]
    assert [row[1:3] for row in rows[::2]] == list(expected.values())
    assert [row[3] for row in rows[:6:2]] == [1.0, 0.0, 1.0] and 0.85 < rows[6][3] < 1


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_preserve_all_brute_force_matches(spark, percent):
    rng = random.Random(1)
    templates = [
        (f"t{n}", " ".join(rng.choices("abcdefg", k=n)))
        for n in (2, 3, 6, 6, 9, 11, 12)
    ]
    fragments = [notice for _, notice in templates] + [*"abcdefgxyz"] * 4
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)]

    expected = []
    for doc_id, doc_text in enumerate(texts):
        bigrams = list(pairwise(re.findall(WORD_PATTERN, doc_text)))
        for start in range(0, len(bigrams), 12):
            for template_id, (_, notice) in enumerate(templates):
                template_bigrams = set(pairwise(notice.split()))
                overlap = template_bigrams & set(bigrams[start : start + 24])
                if 100 * len(overlap) >= percent * len(template_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            len(overlap) / len(template_bigrams),
                        )
                    )

    docs = documents(spark, enumerate(texts))
    scanned_df = scan_licenses(docs, templates, containment=percent / 100)
    assert len(expected) > 200
    assert (
        collect_rows(scanned_df.selectExpr("doc_id", "inline(matches)").drop("label"))
        == expected
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("short", "word")])
