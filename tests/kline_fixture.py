"""A made-up kline endpoint for the tests: deterministic one-minute klines with gaps,
served in pages like the REST API (an array of positional arrays, [] past the data)."""

import json

T0 = 1704067200000
MINUTE = 60_000
END = T0 + 3 * 86_400_000


def _kline(symbol: str, open_ms: int) -> list:
    base = 100.0 + (len(symbol) * 7 + (open_ms // MINUTE) % 97) / 10
    return [open_ms, f"{base:.2f}", f"{base + 1:.2f}", f"{base - 1:.2f}", f"{base + 0.5:.2f}",
            f"{(open_ms // MINUTE) % 13 + 0.25:.8f}", open_ms + MINUTE - 1, "0", (open_ms // MINUTE) % 50, "0", "0", "0"]


def fetch(symbol: str, start_ms: int, limit: int, options: dict) -> str:
    if symbol == "NOSUCHUSDT":
        return '{"code":-1121,"msg":"Invalid symbol."}'
    first = -(-start_ms // MINUTE) * MINUTE
    out = []
    t = first
    while t < END and len(out) < limit:
        if (t // MINUTE) % 211 not in (5, 6, 7):
            out.append(_kline(symbol, t))
        t += MINUTE
    return json.dumps(out, separators=(",", ":"))
