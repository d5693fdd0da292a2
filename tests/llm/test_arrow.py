"""Objects that Python workers keep between tasks."""

from tidemark.llm import arrow


def test_objects_of_other_operators_are_dropped(monkeypatch):
    monkeypatch.setattr(arrow, "_built", {})

    def maker(module, value):
        def build():
            return value
        build.__module__ = module
        return build

    assert arrow.per_worker("a", maker("one", 1)) == 1
    assert arrow.per_worker("a", maker("one", 2)) == 1  # kept, not built again
    assert arrow.per_worker("b", maker("one", 3)) == 3 and set(arrow._built) == {"a", "b"}
    assert arrow.per_worker("c", maker("one", 4)) == 4 and set(arrow._built) == {"b", "c"}
    assert arrow.per_worker("d", maker("two", 5)) == 5 and set(arrow._built) == {"d"}
