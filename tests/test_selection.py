"""Test cross-validation on a synthetic dump whose expected results can be computed by hand."""

from __future__ import annotations

import json
import zlib
from itertools import count, islice

from lexivote.cli import main
from tests.corpora import make_page_line, write_lines


def ids_in_fold(fold: int, n: int) -> list[str]:
    doc_ids = (f"é{i}" for i in count())
    return list(
        islice(
            (doc_id for doc_id in doc_ids if zlib.crc32(doc_id.encode()) % 2 == fold), n
        )
    )


def test_cross_validation_excludes_held_out_pages_from_training(spark, tmp_path):
    *fold0_ids, multiline_id, oov_id, unlabelled_id = ids_in_fold(0, 14)
    lines, links = ["a stray line"], []
    for ids in fold0_ids, ids_in_fold(1, 11):
        for doc_id, word in zip(ids, ["goal"] * 6 + ["song"] * 5):
            lines.append(make_page_line(doc_id, word))
            links.append(f"{doc_id},{word}s")
    # The multi-line page is classified as "songs" only if its lines are aggregated. The next page's
    # word appears in no other page, so it is out of vocabulary when that page is held out.
    lines += [
        make_page_line(multiline_id, "goal goal"),
        *[make_page_line(multiline_id, "song")] * 3,
    ]
    lines += [make_page_line(oov_id, "zither"), make_page_line(unlabelled_id, "goal")]
    links += [f"{multiline_id},songs", f"{oov_id},songs", "absent,songs"]
    output_dir = tmp_path / "comparison"
    paths = (
        write_lines(tmp_path / "links", links),
        write_lines(tmp_path / "dump", lines),
        output_dir,
    )
    command = ["select-classifier", *map(str, paths), "--folds", "2", "--k", "3"]

    assert main(command) == 0
    (part_file,) = output_dir.glob("part-*")
    assert [
        tuple(json.loads(line).values()) for line in part_file.read_text().splitlines()
    ] == [
        ("knn_categorize", 0, 13, 12, 12, 12 / 13, True),
        ("knn_categorize", 1, 11, 11, 11, 1.0, True),
        ("largest_categories", 0, 13, 13, 6, 6 / 13, False),
        # Fold 0 has seven pages labelled "songs" and six labelled "goals".
        ("largest_categories", 1, 11, 11, 5, 5 / 11, False),
        ("naive_bayes_categorize", 0, 13, 12, 12, 12 / 13, False),
        ("naive_bayes_categorize", 1, 11, 11, 11, 1.0, False),
        ("nearest_centroid", 0, 13, 12, 12, 12 / 13, False),
        ("nearest_centroid", 1, 11, 11, 11, 1.0, False),
    ]
    assert main(command) == 1
