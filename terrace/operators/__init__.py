"""DataFrame-to-DataFrame building blocks. Transforms stay lazy; nothing here runs an
action unless its docstring says so."""
