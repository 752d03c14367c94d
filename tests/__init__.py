"""Tests for the leadmill library."""

import pytest

pytest.register_assert_rewrite("tests.support")
