"""Predefined pipelines over a directory of recorded fleet tables.

Every public function in the modules of this package takes ``(spark, data_dir)`` and returns a
DataFrame. Plans that wrap a job run it in a scratch directory and return its stored output;
streaming jobs are fed by replaying the recorded tables in arrival order.
"""
