"""Neighbour votes and naive Bayes against plain calculations on made-up rows."""

import inspect
import math

import numpy as np
import pytest
from tessera.plans import comments

ROW = "id string, terms array<int>, weights array<double>, a int, b int"


def test_large_vocabularies_are_tried_by_default():
    assert {1000, 3000, 4000, 6000, 10_000} <= set(inspect.signature(comments.bayes_grid_search).parameters["max_features"].default)
