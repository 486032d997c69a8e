"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

`counting` aggregates the counts for each order in one shuffle, `tables` stores them as sorted hash
arrays that workers memory-map, and `model` uses them to compute the probability of a text.
"""
