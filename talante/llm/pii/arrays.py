"""SQL array expression builders that scale to many thousands of spans per row."""


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, so Spark evaluates it once, not per element in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_fn: str) -> str:
    """Build an inclusive prefix scan of an array using the binary SQL function `combine_fn`.

    Appending one running total at a time would copy the array for every element. Instead, each pass
    doubles the window that the totals cover, so only log n passes are needed.
    """
    previous_total = "totals[place - shiftleft(1, pass)]"
    step = (
        f"if(place < shiftleft(1, pass), total, {combine_fn}({previous_total}, total))"
    )
    return let(
        "terms",
        values,
        "aggregate(sequence(0, int(log2(size(terms) + 1))), terms, "
        f"(totals, pass) -> transform(totals, (total, place) -> {step}))",
    )


def drop_nested_spans(spans: str, unless: str = "false") -> str:
    """Sort spans by `start` and drop nested ones. For identical ranges, keep the highest `score`.

    Spans that satisfy the `unless` condition are always kept.
    """
    keyed_spans = f"transform({spans}, span -> struct(span.start, -span.end, -span.score, span AS item))"
    running_max_end = prefix_scan("ordered.end", "greatest")
    filtered_spans = f"filter(ordered, (span, at) -> if(at = 0, true, {unless} OR span.end > reach[at - 1]))"
    return let(
        "ordered",
        f"sort_array({keyed_spans}).item",
        let("reach", running_max_end, filtered_spans),
    )
