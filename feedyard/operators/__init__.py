"""DataFrame-in, DataFrame-out steps shared by the jobs: feed line rules, size-checked joins,
single evaluation of expensive expressions, connected components."""
