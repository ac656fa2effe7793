"""DataFrame transformations that build reports from customers, scores and change feeds."""
