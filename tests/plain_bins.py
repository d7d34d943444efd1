"""Rain probability per humidity bin, computed row by row from the bins' rule."""

import pandas as pd


def plain_edges(low: float, high: float) -> list[float]:
    if low == high:
        low, high = low - 0.001 * (abs(low) or 1), high + 0.001 * (abs(high) or 1)
        return [*(i * ((high - low) / 5) + low for i in range(5)), high]
    edges = [*(i * ((high - low) / 5) + low for i in range(5)), high]
    edges[0] -= 0.001 * (high - low)
    return edges


def plain_probability(frame: pd.DataFrame) -> list[tuple[int, float | None]]:
    """Rows and percentage of ``Yes`` for each of the five bins."""
    rows = [(h, r) for h, r in zip(frame["humidity3pm"], frame["raintomorrow"]) if pd.notna(h)]
    edges = plain_edges(min(h for h, _ in rows), max(h for h, _ in rows))
    found = []
    for low, high in zip(edges, edges[1:]):
        inside = [r for h, r in rows if low < h <= high]
        found.append((len(inside), 100 * inside.count("Yes") / len(inside) if inside else None))
    return found
