"""Plain-Python versions of library rules, used as independent checks in tests."""

from __future__ import annotations

import base64
import binascii
import json
import re
from datetime import datetime, timedelta, timezone

STRICT_B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
TYPES = {"page_view", "add_to_cart", "purchase", "search"}


def decode(data: str):
    """(payload or None, parsed object or None)."""
    if not STRICT_B64.fullmatch(data):
        return None, None
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return text, None
    return text, obj if isinstance(obj, dict) else None


def parse_ts(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        if not -62135596800 <= value <= 253402300799:
            return None
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(value * 1_000_000))
    if not isinstance(value, str):
        return None
    m = ISO.fullmatch(value)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if int(s) >= 60:
        return None
    micros = int((frac or ".")[1:7].ljust(6, "0")) if frac else 0
    if zone in (None, "Z"):
        tz = timezone.utc
    else:
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm >= 60 or hh * 60 + mm > 18 * 60:
            return None
        sign = 1 if zone[0] == "+" else -1
        tz = timezone(sign * timedelta(hours=hh, minutes=mm))
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz)
    except ValueError:
        return None


def verdict(data: str):
    """('valid' | 'undecodable' | 'invalid', parsed fields or None)."""
    _, obj = decode(data)
    if obj is None:
        return "undecodable", None
    if not isinstance(obj.get("event_id"), str) or not isinstance(obj.get("session_id"), str):
        return "invalid", None
    if obj.get("event_type") not in TYPES or not isinstance(obj.get("event_type"), str):
        return "invalid", None
    for opt in ("product_id", "user_id"):
        if obj.get(opt) is not None and not isinstance(obj.get(opt), str):
            return "invalid", None
    ts = parse_ts(obj.get("client_timestamp"))
    if ts is None:
        return "invalid", None
    return "valid", (obj["event_id"], obj["event_type"], obj.get("product_id"), obj.get("user_id"),
                     obj["session_id"], ts.astimezone(timezone.utc).replace(tzinfo=None))


def auc_pairs(scores, labels):
    """AUC by counting every positive-negative pair, ties half."""
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def regularized_beta(x, a, b, steps=400_000):
    """Share of the Beta(a, b) density below ``x``, by Simpson's rule over the angle whose squared sine is the value."""
    import math

    import numpy as np
    if x <= 0 or x >= 1:
        return float(x >= 1)
    angle = np.linspace(1e-12, math.asin(math.sqrt(x)), steps + 1)
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    density = 2 * np.exp(scale + (2 * a - 1) * np.log(np.sin(angle)) + (2 * b - 1) * np.log(np.cos(angle)))
    weights = np.ones(steps + 1)
    weights[1:-1:2], weights[2:-1:2] = 4, 2
    return float((density * weights).sum() * (angle[1] - angle[0]) / 3)


def regularized_gamma_q(a, x, terms=2000):
    """Upper regularized incomplete gamma by series (P) for the small arguments used in tests."""
    import math
    if x <= 0:
        return 1.0
    total, term = 1.0 / a, 1.0 / a
    for n in range(1, terms):
        term *= x / (a + n)
        total += term
    p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    return 1.0 - p


def drift_statistic(ref, cur):
    """(method, statistic) for two lists of finite numbers, following the drift table."""
    import math

    import numpy as np
    ref, cur = np.asarray(ref, float), np.asarray(cur, float)
    n, m = len(ref), len(cur)
    values = np.unique(np.concatenate([ref, cur]))
    d = len(values)
    f_ref = np.searchsorted(np.sort(ref), values, side="right") / n
    f_cur = np.searchsorted(np.sort(cur), values, side="right") / m
    c_ref = np.array([np.sum(ref == v) for v in values])
    c_cur = np.array([np.sum(cur == v) for v in values])
    if n <= 1000:
        if d > 5:
            dstat = np.max(np.abs(f_ref - f_cur))
            lam2 = dstat * dstat * n * m / (n + m)
            if lam2 == 0:
                return "ks", 1.0
            p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam2) for k in range(1, 200))
            return "ks", min(max(p, 0.0), 1.0)
        if d > 2:
            total = c_ref + c_cur
            e_ref, e_cur = n * total / (n + m), m * total / (n + m)
            stat = float(np.sum((c_ref - e_ref) ** 2 / e_ref + (c_cur - e_cur) ** 2 / e_cur))
            return "chisquare", regularized_gamma_q((d - 1) / 2, stat / 2)
        x1, x2 = c_ref[0], c_cur[0]
        pooled = (x1 + x2) / (n + m)
        se = math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        z = 0.0 if se == 0 else (x1 / n - x2 / m) / se
        return "z", math.erfc(abs(z) / math.sqrt(2))
    if d > 5:
        w1 = float(np.sum(np.abs(f_ref - f_cur)[:-1] * np.diff(values)))
        return "wasserstein", w1 / max(float(np.std(ref)), 0.001)
    p, q = c_ref / n, c_cur / m
    mid = (p + q) / 2
    def kl(a):
        return float(np.sum(np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / mid), 0.0)))
    return "jensenshannon", math.sqrt(max(0.5 * kl(p) + 0.5 * kl(q), 0.0))
