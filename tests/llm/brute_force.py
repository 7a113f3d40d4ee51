"""Brute-force reference implementations that compute the corpus operators' expected results."""

import hashlib
import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import xxhash


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(items, width: int) -> list[tuple]:
    """Return all windows of `width` consecutive items."""
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def sha256(value: str | bytes | None) -> str:
    """Return the SHA-256 hex digest of a string or bytes, treating None as empty."""
    return hashlib.sha256(
        value if isinstance(value, bytes) else (value or "").encode()
    ).hexdigest()


def repeated_bytes(texts, width: int) -> list[tuple]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) per text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                mask[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        deduped = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        results.append((len(data), sum(mask), len(re.findall(b"\1+", mask)), deduped))
    return results


def repeated_words(texts, width: int) -> list[tuple]:
    """Return (word count, removed word count, remaining text) per text."""
    counts = Counter(
        ngram for text in texts for ngram in sliding_windows(words(text), width)
    )
    results = []
    for text in texts:
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words(text), width))
            if counts[ngram] > 1
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        deduped = " ".join(
            word for i, word in enumerate(words(text)) if i not in removed
        )
        results.append(
            (len(words(text)), len(removed), None if text is None else deduped)
        )
    return results


def repeated_lines(
    texts, width: int, long_line_words: int | None = None
) -> list[tuple]:
    """Return (line count, removed line count, remaining text) per text."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n") if text else [], set()
        windows = list(
            sliding_windows([i for i, line in enumerate(lines) if words(line)], width)
        )
        if long_line_words is not None and width > 1:
            windows += [
                [i]
                for i, line in enumerate(lines)
                if len(words(line)) > long_line_words
            ]
        for window in windows:
            content = tuple(lines[i] for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        results.append((len(lines), len(removed), None if text is None else deduped))
    return results


def plain_words(text: str | None) -> list[str]:
    """Tokenize into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters."""
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def contamination(texts, items, width: int) -> list[tuple]:
    """Return (word count, matched word count, matching item IDs, contaminated flag) per text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if tokens := plain_words(text):
            for ngram in sliding_windows(tokens, min(width, len(tokens))):
                ngram_index[ngram].add(item_id)
    widths, results = set(map(len, ngram_index)), []
    for tokens in map(plain_words, texts):
        matches = [
            (pos, w)
            for n in widths
            for pos, w in enumerate(sliding_windows(tokens, n))
            if w in ngram_index
        ]
        n_hit = len(
            {pos + offset for pos, ngram in matches for offset in range(len(ngram))}
        )
        item_ids = sorted(
            {
                str(i)
                for _, ngram in matches
                for i in ngram_index[ngram]
                if i is not None
            }
        )
        results.append(
            (len(tokens), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(tokens))
        )
    return results


def quality_measures(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = repeated_words([text], 3)[0][1]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 2 * n_repeated > len(tokens),
    )


def near_duplicate_classes(texts, threshold: float = 0.8, width: int = 5) -> list[int]:
    """Label each text with the lowest index in its connected component of near duplicates."""
    texts = [text or "" for text in texts]
    counts, postings = {}, defaultdict(list)
    for text in dict.fromkeys(texts):
        tokens = words(text.lower())
        counts[text] = Counter(sliding_windows(tokens, min(width, len(tokens))))
        for shingle in counts[text]:
            postings[shingle].append(text)

    def compute_weights(shingles: Counter) -> Counter:
        doc_frequencies = (max(len(postings[shingle]), 8) for shingle in shingles)
        idfs = [1 + math.log((1 + len(counts)) / (1 + n)) for n in doc_frequencies]
        trimmed_idfs = sorted(idfs)[len(idfs) // 4 : len(idfs) - len(idfs) // 4]
        trimmed_mean = sum(trimmed_idfs) / len(trimmed_idfs)
        shingle_idfs = zip(
            shingles.items(), (idf + math.log(2) for idf in idfs), strict=True
        )
        return Counter(
            {
                shingle: n * min(idf / trimmed_mean, 1)
                for (shingle, n), idf in shingle_idfs
            }
        )

    labels = {text: texts.index(text) for text in counts}
    weights = {text: compute_weights(shingles) for text, shingles in counts.items()}
    totals = {text: weights[text].total() for text in counts}
    for left, right in {
        pair for candidates in postings.values() for pair in combinations(candidates, 2)
    }:
        intersection = (weights[left] & weights[right]).total()
        if intersection >= (threshold - 1e-9) * (
            totals[left] + totals[right] - intersection
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                text: min_label if label == max_label else label
                for text, label in labels.items()
            }
    return [labels[text] for text in texts]


def shard_assignments(texts, n_shards: int) -> list[tuple]:
    """Return (size, shard, slot) per text."""
    sizes = [len((text or "").encode()) + 1 for text in texts]
    shard_counts, offset, results = Counter(), 0, []
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        results.append((size, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    return results


def simhash(text: str | None) -> int:
    """Compute the 64-bit SimHash by bitwise majority vote over three-word shingle hashes."""
    tokens = words((text or "").encode().lower().decode())
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints: list[int], radius: int) -> list[int]:
    """Link fingerprints within Hamming distance `radius` and label components by lowest index."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            labels[i] != labels[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def importance_sample(texts, targets, percent: int = 5) -> list[tuple]:
    """Return (feature count, weight, score, rank) per text, using its index as the document ID."""

    def hash_ngrams(text: str | None) -> list[int]:
        ngrams = (
            ngram
            for width in (1, 2, 3)
            for ngram in sliding_windows(plain_words(text), width)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    def compute_log_ratio(bucket: int) -> int:
        numerator = (target_counts[bucket] + 1.0) * (n_source + 10_000.0)
        return math.floor(
            1000
            * math.log(
                numerator / ((source_counts[bucket] + 1.0) * (n_target + 10_000.0))
            )
        )

    doc_features = list(map(hash_ngrams, texts))
    source_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total()
    n_target = target_counts.total()
    results = []
    log_ratios = list(map(compute_log_ratio, range(10_000)))
    for doc_id, features in enumerate(doc_features):
        weight = sum(log_ratios[bucket] for bucket in features)
        id_hash = int(sha256(f"42:{doc_id}")[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append((len(features), weight, weight + gumbel_noise))
    eligible = [
        doc_id for doc_id, text in enumerate(texts) if len(plain_words(text)) >= 20
    ]
    sampled = sorted(eligible, key=lambda n: -results[n][2])[
        : percent * len(eligible) // 100
    ]
    return [
        (*row, sampled.index(n) + 1 if n in sampled else None)
        for n, row in enumerate(results)
    ]


def repaired_conversation(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair (turn number, role, text) rows and return the report values and (role, text) pairs.

    Candidate repairs are extended one turn at a time, keeping only the best for each final role.
    """
    turns = sorted(
        (n is not None, n, role or "", text or "") for n, role, text in turns
    )
    turn_numbers = {n for _, n, _, _ in turns if n is not None}
    messages = [turn[2:] for turn in turns]

    def detect_defect(index: int) -> str | None:
        if not (tokens := words(messages[index][1])):
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if tokens[-1][-1] in ".!?" else "truncated"

    def encode_roles(conversation: list[tuple]) -> str:
        return "".join(role[:1] or "?" for role, _ in conversation)

    def extend_repairs(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
        best_by_role = {}
        candidates = (
            (c + cost, a + edit, w + new)
            for c, a, w in repairs
            for cost, edit, new in edits
        )
        for repair in sorted(candidates):
            if re.fullmatch("s?(ua)*u?", encode_roles(repair[2])):
                best_by_role.setdefault(encode_roles(repair[2][-1:]), repair)
        return list(best_by_role.values())

    def with_insertions(repairs: list[tuple]) -> list[tuple]:
        edits = [(0, "", []), (2, "I", [("user", "")]), (2, "I", [("assistant", "")])]
        return extend_repairs(extend_repairs(repairs, edits), edits)

    defects, repairs = list(map(detect_defect, range(len(messages)))), with_insertions(
        [(0, "", [])]
    )
    for (role, text), defect in zip(messages, defects, strict=True):
        edits, penalty = [(3, "D", [])], int(defect == "truncated")
        if defect not in ("blank", "duplicate"):
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (2 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        repairs = with_insertions(extend_repairs(repairs, edits))
    cost, edit_script, repaired = min(
        r for r in repairs if re.fullmatch("(s?(ua)+)?", encode_roles(r[2]))
    )
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(encode_roles(messages))
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (n_gaps, *defect_counts, n_invalid_transitions, cost, edit_script), repaired


def spark_hash(*fields: tuple[int, int]) -> int:
    """Compute Spark's `xxhash64` of integers given as (value, width in bytes) pairs."""
    state = 42
    for value, width in fields:
        state = xxhash.xxh64_intdigest(
            value.to_bytes(width, "little", signed=True), state
        )
    return state - 2**64 * (state >> 63)


def mixing_summary(rows: list[tuple]) -> list[tuple]:
    """Return (ID, size, source size, source target, draw count) per (ID, text, source) row."""
    sources = sorted(
        {source for *_, source in rows}, key=lambda name: (name is None, name)
    )
    weights = {name: 1 + rank % 3 for rank, name in enumerate(sources)}
    docs_by_source = {
        name: [(n, len(words(text))) for n, text, s in rows if s == name]
        for name in sources
    }
    sizes = {name: sum(size for _, size in docs_by_source[name]) for name in sources}
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - 3 * sum(sizes[name] for name in capped)
        words_per_weight = Fraction(
            remaining_budget, sum(weights[name] for name in weights.keys() - capped)
        )
        targets = {
            n: 3 * sizes[n] if n in capped else words_per_weight * weights[n]
            for n in sources
        }
        if not (
            over_cap := {name for name in sources if targets[name] > 3 * sizes[name]}
        ):
            break
        capped |= over_cap

    results = []
    for name in sources:
        epochs, remainder = divmod(round(targets[name]), sizes[name] or 1)
        hashes = {
            doc_id: spark_hash((doc_id, 8), (0, 4))
            for doc_id, _ in docs_by_source[name]
        }
        n_buckets, offset = math.ceil(len(hashes) / 64), 0
        sorted_docs = sorted(
            docs_by_source[name],
            key=lambda doc: (hashes[doc[0]] % n_buckets, hashes[doc[0]]),
        )
        for doc_id, size in sorted_docs:
            n_draws = epochs + (offset + size / 2 < remainder)
            results.append((doc_id, size, sizes[name], float(targets[name]), n_draws))
            offset += size
    return results


def host_verdicts(
    rows: list[tuple[str | None, bool]],
) -> list[tuple[bool, float | None]]:
    """Return (kept flag, smoothed host failure rate) for each document's (host, failed) pair."""
    failures_by_host = defaultdict(list)
    for host, failed in rows:
        if host is not None:
            failures_by_host[host].append(failed)
    rates = [statistics.fmean(failures) for failures in failures_by_host.values()]
    mean = statistics.fmean(rates)
    mean_inv_count = statistics.fmean(
        1 / len(failures) for failures in failures_by_host.values()
    )
    # Estimate the variance of the true rates, then fit a beta prior by the method of moments.
    variance = (statistics.pvariance(rates) - mean_inv_count * mean * (1 - mean)) / (
        1 - mean_inv_count
    )
    prior_strength = (
        min(max(mean * (1 - mean) / variance - 1, 2), 1_000) if variance > 0 else 1_000
    )
    smoothed_rates = {
        h: (sum(flags) + mean * prior_strength) / (len(flags) + prior_strength)
        for h, flags in failures_by_host.items()
    }
    rejected_hosts = {
        host for host, rate in smoothed_rates.items() if 2 * (1 - rate) < 1 - mean
    }
    return [
        (not failed and host not in rejected_hosts, smoothed_rates.get(host))
        for host, failed in rows
    ]
