"""Tests for filtering, listing and distributed reading of image files."""

import os

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from kerbline.radar.photo_files import read_image_files
from kerbline.sources import files
from kerbline.storage import Folder
from tests.support.comparing import collect_sorted_values

# Synthetic test files: each contains its own name instead of image data.
MATCHING_FILES = [
    "1.pbm",
    "copy/1.pbm",
    "a b/50%/é/2.pbm",
    "_day=3/3.pbm",
    "4.pbm.gz",
    "5/6",
]
IGNORED_FILES = [
    "7.pbm",
    "notes.txt",
    "_staged/8.pbm",
    "copy/.old/8.pbm",
    "8.pbm._COPYING_",
]


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "_photos #1"
    for name in MATCHING_FILES + IGNORED_FILES:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(name.encode())
    (root / "9.pbm").touch()
    return root


@pytest.fixture
def wanted(spark):
    return spark.range(11).toDF("photo_id").filter("photo_id != 7")


def build_expected_images(base_uri: str) -> list[tuple]:
    photo_ids = [1, 1, 2, 3, 4, 6]
    return sorted(
        (n, f"{base_uri}/{name}", name.encode())
        for n, name in zip(photo_ids, MATCHING_FILES)
    )


def test_file_names_and_images_are_not_collected_or_broadcast(
    spark, folder, wanted, capsys
):
    images_df = read_image_files(spark, str(folder), wanted)
    assert sorted(images_df.collect()) == build_expected_images(f"file:{folder}")
    assert all(name.endswith(".parquet") for name in images_df.inputFiles())
    wanted.join(images_df, "photo_id", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_reads_images_from_hadoop_only_filesystem(spark, folder, wanted):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cameras.link./all", folder.parent.as_uri())
    uri = f"viewfs://cameras/all/{folder.name}"
    assert sorted(
        read_image_files(spark, uri, wanted).collect()
    ) == build_expected_images(uri)


def test_glob_selects_subfolders_and_missing_folder_raises(spark, folder, wanted):
    assert collect_sorted_values(
        read_image_files(spark, f"{folder}/c*", wanted), "photo_id"
    ) == [1]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_image_files(spark, str(folder / "absent"), wanted)


def test_empty_folder_returns_no_images(spark, tmp_path, wanted):
    assert read_image_files(spark, str(tmp_path), wanted).isEmpty()


def test_unmounted_filesystem_is_listed_with_pyarrow(
    spark, folder, wanted, monkeypatch
):
    fs_and_path = SubTreeFileSystem(str(folder.parent), LocalFileSystem()), folder.name
    monkeypatch.setattr(files, "_open_store", lambda uri: fs_and_path)
    images_df = read_image_files(spark, str(folder), wanted)
    assert sorted(images_df.collect()) == build_expected_images(f"file:{folder}")


def test_reads_folder_in_parallel_and_skips_missing_files(spark, tmp_path, monkeypatch):
    for photo_id in range(40):
        (tmp_path / f"{photo_id}.pbm").write_bytes(b"?")
    os.symlink(tmp_path / "absent", tmp_path / "40.pbm")
    root = Folder(spark, str(tmp_path))
    listing = files.list_files(root)
    (tmp_path / "0.pbm").unlink()
    monkeypatch.setattr(files, "_TASK_BYTES", 256 << 10)
    monkeypatch.setattr(files, "_BATCH_BYTES", 2)
    contents_df = files.read_files(root, listing)
    assert contents_df.rdd.getNumPartitions() > 10
    assert collect_sorted_values(contents_df, "path") == sorted(
        f"{root.path}/{n}.pbm" for n in range(1, 40)
    )
