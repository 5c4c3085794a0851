"""A plain NumPy version of the training loop, used only to check the Spark trainer."""

from __future__ import annotations

import hashlib

import numpy as np


def u(purpose: str, *keys, seed: int = 12345) -> float:
    text = ":".join([str(seed), purpose, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def softmax_rows(z):
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    return e / e.sum(axis=1, keepdims=True), (m[:, 0] + np.log(e.sum(axis=1)))


def train(ids, x, y, val_ids, val_x, val_y, k, batch=32, epochs=5, lr=0.001, momentum=0.9, shards=1):
    """History ``[(epoch, split, loss, accuracy)]`` and final packed weights ``(K, D+1)``."""
    d = x.shape[1]
    shard_of = np.array([int(u("shard", i) * shards) for i in ids])
    order = {}
    for s in range(shards):
        idx = [j for j in range(len(ids)) if shard_of[j] == s]
        idx.sort(key=lambda j: (u("order", ids[j]), ids[j]))
        order[s] = idx
    steps = len(ids) // (batch * shards)
    w = np.zeros((k, d + 1))
    v = np.zeros_like(w)
    x1 = np.hstack([x, np.ones((len(x), 1))])
    vx1 = np.hstack([val_x, np.ones((len(val_x), 1))])
    val_shard = np.array([int(u("shard", i) * shards) for i in val_ids])
    history = []
    for e in range(epochs):
        rate = lr * shards * 0.1 ** (e // 7)
        tl = np.zeros(shards)
        ta = np.zeros(shards)
        for s in range(steps):
            g = np.zeros_like(w)
            for sh in range(shards):
                n = len(order[sh])
                t0 = (e * steps + s) * batch
                rows = [order[sh][t % n] for t in range(t0, t0 + batch)]
                z = x1[rows] @ w.T
                p, lse = softmax_rows(z)
                tl[sh] += (lse - z[np.arange(batch), y[rows]]).sum()
                ta[sh] += (np.argmax(z, axis=1) == y[rows]).sum()
                p[np.arange(batch), y[rows]] -= 1
                g += p.T @ x1[rows] / batch
            g /= shards
            v = momentum * v + g
            w = w - rate * v
        history.append((e, "train", float(np.mean(tl / (steps * batch))), float(np.mean(ta / (steps * batch)))))
        vl, va = [], []
        for sh in range(shards):
            sel = val_shard == sh
            if not sel.any():
                continue
            z = vx1[sel] @ w.T
            _, lse = softmax_rows(z)
            vl.append(float(np.mean(lse - z[np.arange(sel.sum()), val_y[sel]])))
            va.append(float(np.mean(np.argmax(z, axis=1) == val_y[sel])))
        history.append((e, "val", float(np.mean(vl)), float(np.mean(va))))
    return history, w
