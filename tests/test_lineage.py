import pytest

from tallyfleet.operators.lineage import trace_lineage
from tallyfleet.schemas import TOKEN_RECORDS
from tests.helpers import index_by_key, create_dataframe


def walk(parents: dict[str, str | None], token: str) -> tuple:
    for depth in range(len(parents) + 1):
        if token not in parents:
            return "orphaned", token, depth
        if parents[token] is None:
            return "rooted", token, depth
        token = parents[token]
    return "cyclic", None, None


@pytest.mark.parametrize("root", [{"t0": None}, {}], ids=["rooted", "orphaned"])
@pytest.mark.parametrize("depth", [3, 4, 16, 65])
def test_traces_chains_with_depths_near_iteration_boundaries(spark, depth, root):
    parents = {f"t{index + 1}": f"t{index}" for index in range(depth)} | root
    parents |= {"self": "self", "a": "b", "b": "a", "into_loop": "a"}
    rows = [
        {"id": 1, "token_id": child, "parent_token_id": parent}
        for child, parent in parents.items()
    ]
    lineage_df = trace_lineage(create_dataframe(spark, TOKEN_RECORDS, rows))
    expected = {token: walk(parents, token) for token in parents}
    assert (
        index_by_key(lineage_df, "token_id", "lineage", "root_id", "generations")
        == expected
    )
