"""The arithmetic of the rating network on one batch of rows, as tasks run it.

    user mf . item mf  -> cosine ----------------------------+
    user nn | item nn  -> interaction (ReLU, dropout) -------+-> hidden (linear) -> out (linear)
    TF-IDF -> text (ReLU) --+-> content (ReLU) --------------+
    picture -> image (ReLU) +

The ids-only variant lacks the content branch. An entity's vector is its mf half followed by its nn half.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ratingflow.functions.batches import unit_rows

INTERACTION_UNITS = 16
TEXT_UNITS = 64
IMAGE_UNITS = 256
CONTENT_UNITS = 128
HIDDEN_UNITS = 64


class Layer(NamedTuple):
    """``weights`` is inputs x units. The text layer has none here: they live in the table of terms."""

    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.bias


Layers = dict[str, Layer]


def head_layer_names(use_content: bool) -> tuple[str, str]:
    return ("hybrid_hidden", "hybrid_out") if use_content else ("ids_hidden", "ids_out")


def layer_shapes(
    emb_size: int, image_width: int | None, units: dict[str, int] | None = None
) -> dict[str, tuple[int, int]]:
    """Inputs and units of each layer; ids only without an ``image_width``. ``units`` overrides sizes."""
    hidden, out = head_layer_names(image_width is not None)
    defaults = {
        "interaction": INTERACTION_UNITS,
        "text": TEXT_UNITS,
        "image": IMAGE_UNITS,
        "content": CONTENT_UNITS,
    }
    size = {**defaults, hidden: HIDDEN_UNITS, **(units or {}), out: 1}
    inputs = {
        "interaction": 2 * emb_size,
        hidden: 1 + size["interaction"],
        out: size[hidden],
    }
    if image_width is not None:
        inputs |= {
            "text": 0,
            "image": image_width,
            "content": size["text"] + size["image"],
        }
        inputs[hidden] += size["content"]
    return {name: (inputs[name], size[name]) for name in inputs}


def interaction(layers: Layers, user_nn: np.ndarray, item_nn: np.ndarray) -> np.ndarray:
    return _relu(layers["interaction"](np.hstack([user_nn, item_nn])))


def content(
    layers: Layers, text_sums: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The content layer's output and its input. ``text_sums`` is the TF-IDF vector times the term weights."""
    branches = _relu(
        np.hstack([text_sums + layers["text"].bias, layers["image"](image)])
    )
    return _relu(layers["content"](branches)), branches


@dataclass(frozen=True)
class Gradients:
    layers: Layers
    user: np.ndarray
    item: np.ndarray
    text_sums: np.ndarray | None


class ForwardPass:
    """Computes ``prediction`` and keeps what `backward` needs. ``dropout`` multiplies the interaction units."""

    def __init__(
        self,
        layers: Layers,
        user: np.ndarray,
        item: np.ndarray,
        text_sums: np.ndarray | None = None,
        image: np.ndarray | None = None,
        dropout: np.ndarray | float = 1.0,
    ):
        self._layers = layers
        self._image = image
        self._dropout = dropout
        self._hidden_name, self._out_name = head_layer_names(image is not None)
        self._mf, self._nn = zip(np.hsplit(user, 2), np.hsplit(item, 2))
        self._directions = [unit_rows(vector) for vector in self._mf]
        self._cosine = (self._directions[0] * self._directions[1]).sum(
            axis=1, keepdims=True
        )
        self._interaction = interaction(layers, *self._nn)
        parts = [self._cosine, self._interaction * dropout]
        if image is not None:
            self._content, self._branches = content(layers, text_sums, image)
            parts.append(self._content)
        self._merged = np.hstack(parts)
        self._hidden = layers[self._hidden_name](self._merged)
        self.prediction = layers[self._out_name](self._hidden)[:, 0]

    def backward(self, d_prediction: np.ndarray) -> Gradients:
        """The gradients of a loss whose derivative by each prediction is given."""
        found: Layers = {}

        def through(name: str, inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
            found[name] = Layer(inputs.T @ d_outputs, d_outputs.sum(axis=0))
            return d_outputs @ self._layers[name].weights.T

        d_hidden = through(self._out_name, self._hidden, d_prediction[:, None])
        d_merged = through(self._hidden_name, self._merged, d_hidden)
        d_cosine, d_interaction, d_content = np.hsplit(
            d_merged, [1, 1 + self._interaction.shape[1]]
        )

        d_nn = through(
            "interaction",
            np.hstack(self._nn),
            d_interaction * self._dropout * (self._interaction > 0),
        )
        d_entities = []
        for side, d_side_nn in enumerate(np.hsplit(d_nn, 2)):
            own = self._directions[side]
            other = self._directions[1 - side]
            length = np.linalg.norm(self._mf[side], axis=1, keepdims=True)
            d_mf = (
                d_cosine
                * (other - self._cosine * own)
                / np.where(length > 0, length, 1)
            )
            d_entities.append(np.hstack([d_mf, d_side_nn]))

        d_text = None
        if self._image is not None:
            d_branches = through(
                "content", self._branches, d_content * (self._content > 0)
            ) * (self._branches > 0)
            d_text, d_image = np.hsplit(d_branches, [len(self._layers["text"].bias)])
            found["text"] = Layer(self._layers["text"].weights, d_text.sum(axis=0))
            found["image"] = Layer(self._image.T @ d_image, d_image.sum(axis=0))
        return Gradients(found, *d_entities, d_text)


def _relu(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0)
