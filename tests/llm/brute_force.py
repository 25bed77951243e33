"""Brute-force reference implementations of the corpus operators in pure Python."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, length):
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def repeated_ngram_positions(items, length, counts):
    """Return the positions covered by an n-gram that occurs more than once according to `counts`."""
    return {
        i + k
        for i, ngram in enumerate(ngrams(items, length))
        if counts[ngram] > 1
        for k in range(length)
    }


def shingles(text, length=5):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(ngrams(tokens, min(length, len(tokens))) if tokens else ())


def find_similar_pairs(shingle_sets, threshold=0.75):
    """Return the key pairs whose sets have a Jaccard similarity of at least `threshold`."""
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sorted(shingle_sets.items()), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def url_verdict(url, rules):
    """Return the URL's host, path, most specific matching rule and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWERCASE_TABLE), slash + tail
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return host, path, rule, verdict


def quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeated = len(repeated_ngram_positions(tokens, 8, Counter(ngrams(tokens, 8))))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def overlap_positions(text, benchmark_items, window=13, substitutions=3):
    """Return word positions from the first to the last match in each window that fuzzy-matches a benchmark item."""
    word_pattern = r"[\u4E00-\u9FFF]|[^\W_\u4E00-\u9FFF]+"
    doc_words = re.findall(word_pattern, (text or "").lower())
    positions = set()
    for item in benchmark_items:
        item_words = re.findall(word_pattern, (item or "").lower())
        for shift in range(-len(item_words), len(doc_words)):
            matches = [
                i
                for i, word in enumerate(item_words, shift)
                if 0 <= i < len(doc_words) and doc_words[i] == word
            ]
            for start in matches:
                window_matches = [i for i in matches if start <= i < start + window]
                if len(window_matches) >= min(window - substitutions, len(item_words)):
                    positions.update(range(start, window_matches[-1] + 1))
    return positions


def pattern_spans(text):
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(candidate, window):
    distributions = (
        [n / window for n in Counter(ngram).values()]
        for ngram in ngrams(candidate, window)
    )
    return max(-sum(p * math.log2(p) for p in probs) for probs in distributions)
