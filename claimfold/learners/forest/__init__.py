"""Random forests (Breiman, 2001) and extremely randomised trees (Geurts et al., 2006), as tables.

Fully grown trees scale with their training data, so MLlib, which holds a model in one process and
limits depth to 30, cannot fit them. Here the large nodes at the top of a tree (the crown) are
split with Spark aggregations. Once a node is within a size limit (a cell), a single task builds
its entire subtree (Panda et al., 2009). Every random draw is a hash of its tree, node or row, and
distributed and local splitting use the same rule, so the trees do not depend on where training
switches between the two.
"""

__all__ = []
