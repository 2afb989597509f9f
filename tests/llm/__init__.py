"""Tests for the corpus operators. All texts, URLs and chat turns in these tests are synthetic."""
