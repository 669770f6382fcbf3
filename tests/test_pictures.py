"""Tests for image decoding, image models and downloads. All images, corrupt files and URLs are synthetic."""

import io
import time
import urllib.error
import zlib

import numpy as np
import pytest
from ratingflow.operators.images import Embedder, OnnxImageModel
from ratingflow.plans import pictures
from ratingflow.sources import pixels
from ratingflow.sources.pictures import PictureFolder, PictureTable
from ratingflow.sources.tables import read_table, create_small_table, write_tables
from tests import png_files
from tests.brute_force import ReferenceShop, compute_image_vector
from tests.compare import get_query_plan, collect_rows

NOISE = np.random.default_rng(0).integers(0, 256, (40, 30, 3), dtype=np.uint8)


@pytest.mark.parametrize("colour", png_files.CHANNELS)
def test_decodes_all_colour_types_and_filters(colour):
    for seed in range(10):
        content = png_files.make_random_picture(np.random.default_rng(seed), colour)
        assert np.array_equal(pixels.decode(content).pixels, png_files.decode(content))


def test_truncated_file_raises_unless_allow_truncated_is_set():
    content = png_files.encode(NOISE, 2)
    recovered_row_counts = []
    for length in [*range(0, len(content), 13), len(content) - 1]:
        with pytest.raises(pixels.UnreadablePictureError):
            pixels.decode(content[:length])
        if length > 300:
            image = pixels.decode(content[:length], allow_truncated=True)
            assert np.array_equal(
                image.pixels[: image.rows_read], NOISE[: image.rows_read]
            )
            assert not image.pixels[image.rows_read :].any() and not image.complete
            recovered_row_counts.append(image.rows_read)
    assert (
        recovered_row_counts == sorted(recovered_row_counts)
        and recovered_row_counts[-1] == 40
    )


def test_detects_single_byte_corruption():
    content = png_files.encode(NOISE[:4, :4], 2)
    for offset in range(len(content)):
        with pytest.raises(pixels.UnreadablePictureError):
            pixels.decode(
                content[:offset]
                + bytes([content[offset] ^ 0x40])
                + content[offset + 1 :]
            )


def encode_with_jvm(spark, samples: np.ndarray, image_format: str) -> bytes:
    """Encode an image in the given format using Java ImageIO."""
    jvm = spark._jvm
    png = png_files.encode(samples, 2 if samples.shape[2] == 3 else 0)
    image_io = jvm.javax.imageio.ImageIO
    output_stream = jvm.java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(jvm.java.io.ByteArrayInputStream(png)),
        image_format,
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def test_decodes_jpeg_and_other_formats_with_or_without_pillow(spark):
    gradient = np.fromfunction(
        lambda y, x, channel: 3 * y + x + 50 * channel, (40, 30, 3)
    ).astype(np.uint8)
    jpeg = encode_with_jvm(spark, gradient, "jpeg")
    valid_cases = {
        "_a.jpg": (jpeg, gradient),
        "same again": (jpeg, gradient),
        "trailing": (jpeg + b"more", gradient),
        "grey": (
            encode_with_jvm(spark, gradient[..., :1], "jpeg"),
            gradient[..., [0, 0, 0]],
        ),
        "bitmap": (encode_with_jvm(spark, NOISE, "bmp"), NOISE),
        "plain": (png_files.encode(NOISE, 2), NOISE),
        "one bit": (
            png_files.build_png(zlib.compress(b"\0\xff"), 8, 1, 0, depth=1),
            np.full_like(gradient, 255),
        ),
    }
    truncated_files = {"cut": jpeg[:-40], "header only": jpeg[:100]}
    rows = [
        *((name, content) for name, (content, _) in valid_cases.items()),
        *truncated_files.items(),
    ]
    files_df = create_small_table(spark, rows, "file_name string, content binary")
    strict, lenient = (
        {
            row["file_name"]: row
            for row in collect_rows(
                Embedder(size=(40, 30), allow_truncated=allow).tensors(files_df)
            )
        }
        for allow in (False, True)
    )
    for name, (_, expected) in valid_cases.items():
        assert np.abs(strict[name]["pixels"] - expected.ravel()).mean() < 2, name
    assert [strict["cut"]["problem"], lenient["header only"]["problem"]] == [
        "cut off",
        "cut off",
    ]
    assert np.abs(lenient["cut"]["pixels"] - gradient.ravel())[:900].mean() < 2


def test_missing_decoder_is_not_treated_as_corrupt_file(monkeypatch):
    monkeypatch.setattr(pixels, "HAS_PILLOW", False)
    with pytest.raises(
        pixels.MissingDecoderError, match="WebP pictures here needs Pillow"
    ):
        pixels.decode(b"RIFF\0\0\0\0WEBPVP8 ")


def test_decodes_144_megapixel_image_in_strips():
    content = png_files.build_png(
        zlib.compress((b"\0" + b"\7" * 12_000) * 12_000, 1), 12_000, 12_000, 0
    )
    image = pixels.decode(content, size=(32, 32))
    assert image.sums.tolist() == [7 * 12_000**2] * 3 and (image.pixels == 7).all()


def test_filter_state_is_preserved_across_strips(monkeypatch):
    monkeypatch.setattr(pixels, "_STRIP_BYTES", 100)
    assert np.array_equal(pixels.decode(png_files.encode(NOISE, 2)).pixels, NOISE)


def test_resizing_samples_pixel_centres():
    content = png_files.encode(np.arange(16).reshape(4, 4, 1), 0)
    assert pixels.decode(content, size=(2, 2)).pixels[..., 0].tolist() == [
        [5, 7],
        [13, 15],
    ]


@pytest.mark.usefixtures("beyond_broadcast")
def test_image_bytes_are_not_shuffled_or_broadcast(spark):
    def compute_sizes(files_df, _):
        assert "Exchange" not in get_query_plan(files_df)
        return files_df.selectExpr("file_name", "length(content) AS n_bytes")

    table = PictureTable(
        create_small_table(
            spark, [("a", b"12"), ("b", b"1")], "file_name string, content binary"
        )
    )
    assert table.decode(
        create_small_table(spark, [("a",)], "file_name string"), compute_sizes
    ).collect() == [("a", 2)]


def test_recover_truncated_images(spark, odd_dir):
    rows_by_file = {
        row.file_name: row
        for row in pictures.recover_truncated_images(spark, odd_dir).collect()
    }
    states = [
        rows_by_file[name].state for name in ("A.png", "cut.jpg", "tail.png", "page.gz")
    ]
    assert states == ["complete", "recovered", "recovered", "unreadable"]
    expected_pixels = png_files.decode(
        ReferenceShop(odd_dir).files["tail.png"] + b"\x82"
    )
    assert (
        rows_by_file["tail.png"].image_vec == compute_image_vector(expected_pixels)
        and rows_by_file["page.gz"].image_vec is None
    )


def test_patch_features_preserve_similarity_and_are_stable_when_images_are_added(
    spark, tiny_dir, tmp_path
):
    subset_df = read_table(spark, tiny_dir, "image_files").filter(
        "hash(file_name) % 3 != 0"
    )
    write_tables(
        spark,
        {"image_files": subset_df, "products": read_table(spark, tiny_dir, "products")},
        str(tmp_path),
    )
    subset_rows = pictures.embed_images_by_patches(
        spark, str(tmp_path), f"{tmp_path}/filters"
    ).collect()
    all_rows = pictures.embed_images_by_patches(
        spark, tiny_dir, f"{tmp_path}/filters"
    ).collect()
    vectors_by_file = {row.file_name: row.image_vec for row in all_rows}
    assert 0 < len(subset_rows) < len(all_rows)
    assert all(
        np.allclose(row.image_vec, vectors_by_file[row.file_name])
        for row in subset_rows
        if row.file_name in vectors_by_file
    )
    shop = ReferenceShop(tiny_dir)
    assert {row.item_id for row in all_rows} >= set(shop.products)
    features = np.array([row.image_vec for row in all_rows])
    reference_vectors = np.array(
        [compute_image_vector(shop.pixels[row.file_name]) for row in all_rows]
    )
    assert features.shape[1] == 1_280 and np.isfinite(features).all()
    distances = [
        np.linalg.norm(vectors[:, None] - vectors, axis=2).ravel()
        for vectors in (features, reference_vectors)
    ]
    assert np.corrcoef(distances)[0, 1] > 0.7


def make_onnx_negation_model() -> bytes:
    """Build an ONNX model with a single Neg node by encoding its protobuf fields directly."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x") + encode_field(2, b"y") + encode_field(4, b"Neg")
    )
    graph = (
        node
        + encode_field(2, b"g")
        + encode_field(11, encode_field(1, b"x") + float_type)
        + encode_field(12, encode_field(1, b"y") + float_type)
    )
    return b"\x08\x08" + encode_field(7, graph) + encode_field(8, b"\x10\x0d")


def test_embedder_accepts_onnx_model_with_any_output_dimension(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(make_onnx_negation_model())
    files_df = create_small_table(
        spark,
        [("a", png_files.encode(NOISE, 2)), ("b", b"")],
        "file_name string, content binary",
    )
    embedder = Embedder(OnnxImageModel(spark, f"{tmp_path}/model.onnx"), size=(40, 30))
    expected = [
        ("a", None, (-NOISE.astype(float)).ravel().tolist()),
        ("b", "empty", None),
    ]
    assert sorted(embedder.embed(files_df).collect()) == expected


def test_picture_folder_never_overwrites_and_ignores_subfolders(spark, tmp_path):
    (tmp_path / "held").write_bytes(b"old")
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "deep").write_bytes(b"")
    folder = PictureFolder(spark, str(tmp_path))
    assert (
        folder.add(
            create_small_table(
                spark,
                [("held", b"newer"), ("_new", b"")],
                "file_name string, content binary",
            )
        )
        == 1
    )
    assert dict(folder.sizes().collect()) == {"held": 3, "_new": 0}
    with pytest.raises(Exception, match="not a legal file name"):
        folder.add(
            create_small_table(
                spark, [("../outside", b"")], "file_name string, content binary"
            )
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_new", "held", "inner"]


def test_folder_listing_is_not_broadcast(spark, tmp_path):
    large_df = spark.range(10**9).selectExpr("string(id) AS file_name")
    assert "Broadcast" not in get_query_plan(
        large_df.join(PictureFolder(spark, str(tmp_path)).names(), "file_name")
    )


def make_manifest(spark, rows):
    numbered_rows = [(i, *row) for i, row in enumerate(rows)]
    return create_small_table(
        spark, numbered_rows, "product_row int, file_name string, url string"
    )


def test_list_assets_reads_file_names_from_index_for_new_folder(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delattr(PictureFolder, "_listing")
    sizes = {
        row.file_name: row.n_bytes
        for row in pictures.list_assets(spark, odd_dir).collect()
    }
    assert sizes == {
        name: len(content) for name, content in ReferenceShop(odd_dir).files.items()
    }


def test_reindex_discovers_externally_written_files(spark, tmp_path):
    folder = PictureFolder(spark, str(tmp_path))
    for expected_names in ["a"], ["a", "b"]:
        (tmp_path / expected_names[-1]).write_bytes(b"")
        folder.reindex()
        assert sorted(name for (name,) in folder.names().collect()) == expected_names
