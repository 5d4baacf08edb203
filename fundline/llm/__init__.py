"""Training-data operators: text in, corpus-ready tables and files out.

Every operator takes DataFrames and parameters; ``jobs`` applies them to the tables of a
folder. Python runs on executors only, in Arrow batches, and the session's shared
checkpoint folder holds whatever has to outlive a stage.
"""
