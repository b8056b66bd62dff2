"""Both profiles over a landing folder on disk, with files no reader should take."""

import os


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_folder_keys_keep_spaces_plus_and_unicode(spark, scratch_dir):
    from sluice.sources.objects import read_object_directory

    root = os.path.join(scratch_dir, "land")
    _write(root, "a b+c%d/Zoë ü.csv", "name\nx\n")
    keys = [r.file_key for r in read_object_directory(spark, root).collect()]
    assert keys == ["a b+c%d/Zoë ü.csv"]
