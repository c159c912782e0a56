from random import Random

import pytest

from tests.support import make_df, make_playlist_response, settings, values
from viewledger.operators.page_chains import walk_page_chains
from viewledger.sizes import HOT_ROWS_SETTING


def bfs_page_numbers(pages):
    """Compute page numbers by breadth-first search over (run_id, token, next_token) tuples."""
    depths, frontier = {}, {
        index for index, (_, token, _) in enumerate(pages) if token is None
    }
    depth = 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        next_keys = {
            (pages[index][0], pages[index][2]) for index in frontier if pages[index][2]
        }
        frontier = {
            index for index, page in enumerate(pages) if page[:2] in next_keys
        } - set(depths)
        depth += 1
    return {index: depths.get(index) for index in range(len(pages))}


def make_page_chain(run_id, tokens):
    return [
        (run_id, token, next_token) for token, next_token in zip(tokens, tokens[1:])
    ]


def assert_page_numbers_match_bfs(spark, pages, pages_per_task):
    responses = [
        make_playlist_response(index, [], next_token, run_id=run_id, page_token=token)
        for index, (run_id, token, next_token) in enumerate(pages)
    ]
    with settings(spark, {HOT_ROWS_SETTING: str(pages_per_task)}):
        numbered_df = walk_page_chains(make_df(spark, "raw_responses", responses))
    assert dict(values(numbered_df, "response_id", "page_no")) == bfs_page_numbers(
        pages
    )


@pytest.mark.parametrize("pages_per_task", [50, 100_000])
def test_long_chains_with_shortcut_cycles_and_missing_page(spark, pages_per_task):
    main_tokens = [None, *[f"t{index}" for index in range(1500)]]
    pages = [
        *make_page_chain(1, main_tokens),
        *make_page_chain(1, ["t100", "detour", "t900"]),
        *make_page_chain(1, ["t1200", "t3"]),
        *make_page_chain(1, ["lost", "x", "y", "t50"]),
        *make_page_chain(1, ["ring1", "ring2", "ring3", "ring1"]),
        *make_page_chain(2, main_tokens[:300] + [None]),
        *make_page_chain(3, main_tokens[1:200]),
        *make_page_chain(4, main_tokens[:4]),
    ]
    assert_page_numbers_match_bfs(spark, pages + pages[:20], pages_per_task)


@pytest.mark.parametrize("pages_per_task", [3, 100_000])
def test_random_token_graphs_match_bfs(spark, pages_per_task):
    rng = Random(5)
    tokens = [None, "", ">", *map(str, range(22))]
    pages = [
        (rng.randrange(6), rng.choice(tokens), rng.choice(tokens)) for _ in range(300)
    ]
    assert_page_numbers_match_bfs(spark, pages, pages_per_task)
