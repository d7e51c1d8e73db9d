"""Brute-force reference implementations of the graph jobs, enumerating every pair and traversing every edge."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta
from itertools import combinations, permutations


def names_of(article: dict) -> set[str]:
    return set(article["entities"] or ()) - {"", None}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    connected_components, unvisited = [], set(nodes)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier)) - members
        ):
            members = members | frontier
        connected_components.append(members)
        unvisited -= members
    return connected_components


def _cluster_articles(
    articles: list[dict], get_blocking_keys, is_match=lambda left, right: True
) -> list[list[dict]]:
    articles_by_key = defaultdict(list)
    for article in articles:
        for key in get_blocking_keys(article):
            articles_by_key[key].append(article)
    pairs = (
        pair
        for block in articles_by_key.values()
        for pair in combinations(block, 2)
        if is_match(*pair)
    )
    articles_by_id = {article["article_id"]: article for article in articles}
    edges = ((left["article_id"], right["article_id"]) for left, right in pairs)
    return [
        [articles_by_id[member] for member in members]
        for members in components(articles_by_id, edges)
    ]


def identities(articles: list[dict]) -> list[tuple]:
    def get_dedup_keys(article):
        blank_keys = {("url", ""), ("content", ""), ("content", "No Content")}
        return {("url", article["url"]), ("content", article["content"])} - blank_keys

    rows = []
    for cluster in _cluster_articles(articles, get_dedup_keys):
        _, canonical_id = min(
            (article["ingest_ts"], article["article_id"]) for article in cluster
        )
        rows += [
            (article["article_id"], canonical_id, len(cluster)) for article in cluster
        ]
    return rows


def stories(articles: list[dict]) -> list[tuple]:
    def is_match(left, right):
        is_within_window = abs(left["ingest_ts"] - right["ingest_ts"]) <= timedelta(
            hours=24
        )
        return is_within_window and len(names_of(left) & names_of(right)) >= 3

    rows = []
    for cluster in _cluster_articles(articles, names_of, is_match):
        ids = [article["article_id"] for article in cluster]
        sources, start_ts = {article["source"] for article in cluster}, min(
            article["ingest_ts"] for article in cluster
        )
        rows += [
            (article_id, min(ids), len(ids), len(sources), start_ts)
            for article_id in ids
        ]
    return rows


def links(articles: list[dict]) -> dict[str, Counter]:
    weights = {name: Counter() for article in articles for name in names_of(article)}
    for article in articles:
        for src, dst in permutations(names_of(article), 2):
            weights[src][dst] += 1
    return weights


def page_rank(articles: list[dict]) -> list[tuple]:
    weights = links(articles)
    scores = dict.fromkeys(weights, 1 / len(weights))
    weighted_degrees = {
        name: neighbours.total() for name, neighbours in weights.items()
    }
    for _ in range(20):
        dangling_share = sum(
            scores[name] for name in weights if not weights[name]
        ) / len(weights)
        contributions = {
            name: dangling_share
            + sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in neighbours.items()
            )
            for name, neighbours in weights.items()
        }
        scores = {
            name: 0.15 / len(weights) + 0.85 * contribution
            for name, contribution in contributions.items()
        }
    return [(name, len(weights[name]), score) for name, score in scores.items()]


def communities(articles: list[dict]) -> list[tuple]:
    weights = links(articles)

    def select_label(name, labels):
        votes = Counter({labels[name]: max(weights[name].values(), default=1)})
        for neighbour, weight in weights[name].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {name: name for name in weights}
    for _ in range(10):
        labels = {name: select_label(name, labels) for name in weights}
    sizes = Counter(labels.values())
    return [(name, label, sizes[label]) for name, label in labels.items()]


def hops(articles: list[dict]) -> list[tuple]:
    weights = links(articles)
    article_counts = Counter(name for article in articles for name in names_of(article))
    frontier = [min(article_counts, key=lambda name: (-article_counts[name], name))]
    visited = {frontier[0]: (0, None)}
    while frontier:
        previously_visited = set(visited)
        for name in sorted(frontier):
            for neighbour in weights[name]:
                visited.setdefault(neighbour, (visited[name][0] + 1, name))
        frontier = visited.keys() - previously_visited
    return [
        (name, *distance_and_parent) for name, distance_and_parent in visited.items()
    ]
