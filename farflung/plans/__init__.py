"""DataFrame patterns that keep task and broadcast sizes bounded regardless of data skew."""
