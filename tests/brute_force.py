"""Row-by-row reference implementations of the jobs that depend on pixel values and cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from ratingflow.plans import catalogue_sql, features_sql, shop_sql
from tests import png_files
from tests.compare import run_sql


def get_file_stem(file_name: str) -> str:
    dot_index = file_name.rfind(".")
    return file_name[:dot_index] if 0 < dot_index < len(file_name) - 1 else file_name


def compute_image_tensor(pixels: np.ndarray) -> np.ndarray:
    row_indices, col_indices = (
        [math.floor((i + 0.5) * size / 32) for i in range(32)]
        for size in pixels.shape[:2]
    )
    return pixels[np.ix_(row_indices, col_indices)].astype(float)


def compute_image_vector(pixels: np.ndarray) -> list[float]:
    tensor = compute_image_tensor(pixels)
    block_offsets = [(y, x) for y in range(0, 32, 8) for x in range(0, 32, 8)]
    return [
        float(tensor[y : y + 8, x : x + 8, channel].mean())
        for y, x in block_offsets
        for channel in range(3)
    ]


def standardized(
    vectors: dict[str, list[float]], train_keys: set[str]
) -> dict[str, list[float]]:
    train_vectors = np.array([vectors[key] for key in train_keys])
    std = np.where(np.ptp(train_vectors, axis=0) > 0, train_vectors.std(axis=0), np.inf)
    return {
        key: ((vector - train_vectors.mean(axis=0)) / std).tolist()
        for key, vector in vectors.items()
    }


def tfidf(document: str, idf: dict[str, float]) -> dict[str, float]:
    weights = {
        term: n * idf[term]
        for term, n in sorted(Counter(document.split(" ")).items())
        if term in idf
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


class ReferenceShop:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.files = {
            row["file_name"]: row["content"] for row in self.table("image_files")
        }

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def pixels(self) -> dict[str, np.ndarray]:
        """Decoded pixels by file name, excluding unreadable files."""
        decoded = {
            name: png_files.decode(content) for name, content in self.files.items()
        }
        return {name: pixels for name, pixels in decoded.items() if pixels is not None}

    @cached_property
    def products(self) -> dict[str, dict]:
        file_by_stem = {
            get_file_stem(name): name for name in sorted(self.files, reverse=True)
        }
        text_rows = sorted(
            run_sql(catalogue_sql.COMBINED_PRODUCT_TEXT, self.data_dir),
            key=lambda r: -r["product_row"],
        )
        products = {
            row["item_id"]: row
            for row in text_rows
            if file_by_stem.get(row["item_id"]) in self.pixels
        }
        raw = {
            item: compute_image_vector(self.pixels[file_by_stem[item]])
            for item in products
        }
        scaled = standardized(raw, set(raw))
        return {
            key: {
                **products[key],
                "file_name": file_by_stem[key],
                "raw": raw[key],
                "image_vec": scaled[key],
            }
            for key in products
        }

    def features(self, test_start_time: int | None = None) -> list[dict]:
        rows = train_rows = run_sql(features_sql.REVIEW_DOCUMENTS, self.data_dir)
        if test_start_time is not None:
            rows = [row for row in rows if row["review_time"] is not None]
            train_rows = [row for row in rows if row["review_time"] < test_start_time]
        raw = {item: product["raw"] for item, product in self.products.items()}
        scaled = standardized(
            raw,
            (
                set(raw)
                if test_start_time is None
                else {row["item_id"] for row in train_rows}
            ),
        )
        doc_freq = Counter(
            term
            for row in train_rows
            for term in set(row["document"].split(" "))
            if len(term) > 1
        )
        idf = {
            term: math.log((1 + len(train_rows)) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }
        term_index, user_index, item_index = (
            {value: index for index, value in enumerate(sorted(set(values)))}
            for values in (
                doc_freq,
                [row["user_id"] for row in train_rows],
                [row["item_id"] for row in train_rows],
            )
        )
        return [
            {
                **row,
                "split": (
                    "train"
                    if test_start_time is None or row["review_time"] < test_start_time
                    else "test"
                ),
                "user_idx": user_index.get(row["user_id"]),
                "item_idx": item_index.get(row["item_id"]),
                "term_idx": [term_index[term] for term in tfidf(row["document"], idf)],
                "term_weights": list(tfidf(row["document"], idf).values()),
                "image_vec": scaled[row["item_id"]],
            }
            for row in rows
        ]

    def scored(self, reviews: str = "reviews", key: str = "review_id") -> list[dict]:
        """Return the saved model's inputs and predictions for the rows of a table or subquery."""
        text_sql = shop_sql.build_combined_text_sql(
            "chosen", key, ["review_text", "summary"], "user_text"
        )
        sql = f"""
            WITH chosen AS (SELECT * FROM {reviews})
            SELECT {key}, item_id, user_id, rating, user_text FROM chosen JOIN {text_sql} USING ({key})"""
        rows = [
            row
            for row in run_sql(sql, self.data_dir)
            if row["item_id"] in self.products
        ]
        for row in rows:
            product = self.products[row["item_id"]]
            weights = tfidf(f"{row['user_text']} {product['item_text']}", self.idf)
            id_features = self.id_features(row["user_id"], row["item_id"])
            hybrid_features = np.concatenate(
                [id_features, self.content(weights, product["image_vec"])]
            )
            row.update(
                terms=list(weights),
                term_weights=list(weights.values()),
                image_vec=product["image_vec"],
            )
            row["prediction"] = float(
                self.layer("hybrid_out", self.layer("hybrid_hidden", hybrid_features))[
                    0
                ]
            )
            row["ids_only"] = self.ids_score(row["user_id"], row["item_id"])
        return rows

    def content(self, weights: dict[str, float], image_vec: list[float]) -> np.ndarray:
        text_vec = self.layer("text", []) + sum(
            weight * self.term_rows[term] for term, weight in weights.items()
        )
        return self.layer(
            "content",
            np.concatenate([text_vec, self.layer("image", image_vec)]).clip(0),
        ).clip(0)

    def id_features(self, user_id: str | None, item_id: str | None) -> np.ndarray:
        unknown = np.zeros((2, 32))
        user = self.entities["user"].get(user_id, unknown)
        item = self.entities["item"].get(item_id, unknown)
        cosine = (
            user[0] @ item[0] / (np.linalg.norm(user[0]) * np.linalg.norm(item[0]) or 1)
        )
        return np.concatenate(
            [
                [cosine],
                self.layer("interaction", np.concatenate([user[1], item[1]])).clip(0),
            ]
        )

    def ids_score(self, user_id: str | None, item_id: str | None) -> float:
        return float(
            self.layer(
                "ids_out", self.layer("ids_hidden", self.id_features(user_id, item_id))
            )[0]
        )

    def layer(self, name: str, inputs) -> np.ndarray:
        weights, biases = self.layers[name]
        return weights @ np.array(inputs) + biases

    @cached_property
    def layers(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        units = sorted(self.table("model_layers"), key=lambda row: row["unit"])
        return {
            name: tuple(
                np.array([row[col] for row in units if row["layer"] == name])
                for col in ("weights", "bias")
            )
            for name in {row["layer"] for row in units}
        }

    @cached_property
    def entities(self) -> dict[str, dict[str, np.ndarray]]:
        embeddings = {"user": {}, "item": {}}
        for row in self.table("model_embeddings"):
            embeddings[row["kind"]][row["entity_id"]] = np.array(
                [row["mf_vec"], row["nn_vec"]]
            )
        return embeddings

    @cached_property
    def idf(self) -> dict[str, float]:
        return {row["term"]: row["idf"] for row in self.table("model_terms")}

    @cached_property
    def term_rows(self) -> dict[str, np.ndarray]:
        return {
            row["term"]: np.array(row["weights"]) for row in self.table("model_terms")
        }
