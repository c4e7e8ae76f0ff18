"""landfall: Spark analytics over landed text files.

The library turns raw landed lines (commodity-trade exports, fire-weather
readings, prose volumes, FASTA files and symbol-count files) into typed
DataFrames and answers aggregate questions over them with Spark built-ins.

Layout:

- ``sources``   read landed lines and parse them into typed records
- ``functions`` column expressions shared by the analyses (tokenising,
  strict parsing, entropy terms, text rendering)
- ``operators`` DataFrame -> DataFrame analyses
- ``plans``     end-to-end jobs over a folder of landing tables
- ``streaming`` the same analyses kept up to date over a stream of lines
- ``sinks``     key<TAB>value text output and its reader
"""

__version__ = "0.1.0"
