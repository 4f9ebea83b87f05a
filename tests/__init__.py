import pytest

pytest.register_assert_rewrite("tests.support.comparison", "tests.support.frames")
